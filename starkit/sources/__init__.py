"""Source specifications, readers and typing of the raw extracts."""

from starkit.sources.specs import SOURCE_NAMES, SOURCE_SPECS, SourceSpec
from starkit.sources.tables import load_raw, load_typed, typed_sources
from starkit.sources.typing import normalize_columns, resolve_aliases, type_source

__all__ = [
    "SOURCE_NAMES",
    "SOURCE_SPECS",
    "SourceSpec",
    "load_raw",
    "load_typed",
    "normalize_columns",
    "resolve_aliases",
    "type_source",
    "typed_sources",
]
