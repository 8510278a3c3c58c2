"""The warehouse model and the analytical jobs built on it."""
