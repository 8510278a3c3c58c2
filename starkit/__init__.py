"""starkit: a Spark-native warehouse for an online game's user, session and plan extracts.

The package turns raw extract tables into a typed star schema (six dimensions,
three facts), runs data-quality checks, answers business questions (channel
usage, plan adoption, prorated revenue, player activity) and publishes the
results as Parquet and CSV.  Everything is expressed with DataFrame operations
so that Catalyst plans it and the same code runs on a laptop or a cluster.

Layout:
    functions/  column-level rules (text cleanup, date, number and money typing,
                business classifiers)
    sources/    source specifications, readers, typing of raw extracts, CSV I/O
    operators/  reusable DataFrame operators (lookups, orphans, versions,
                quality checks, keyed merge-on-read tables)
    plans/      the warehouse model and the analytical jobs
    streaming/  Structured Streaming ingestion of session exports
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
