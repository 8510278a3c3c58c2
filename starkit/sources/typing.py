"""Typing of a raw extract: header normalisation, aliases, NA tokens and types.

Every decision is made from ``df.columns`` and ``df.schema`` while the plan is
built; the result is one ``select`` that Catalyst fuses into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starkit.functions.numeric import parse_money, parse_whole_number
from starkit.functions.temporal import with_column_fallback, with_timestamps
from starkit.functions.text import null_tokens, snake_case
from starkit.sources.specs import DATE_NAME_KEYWORDS, SourceSpec


class SchemaError(ValueError):
    """A source lacks a required column or has clashing headers."""


def normalized_names(columns: list[str]) -> list[str]:
    """Snake-case every header; two headers with the same result are an error."""
    names = [snake_case(c) for c in columns]
    seen: dict[str, str] = {}
    for raw, name in zip(columns, names):
        if name in seen:
            raise SchemaError(f"columns {seen[name]!r} and {raw!r} both normalise to {name!r}")
        seen[name] = raw
    return names


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename every column to its snake-case form."""
    return df.toDF(*normalized_names(df.columns))


def alias_source(columns: list[str], canonical: str | None, aliases: tuple[str, ...]) -> str | None:
    """The column that supplies ``canonical``: itself, else the first alias present."""
    if canonical is None:
        return None
    if canonical in columns:
        return canonical
    return next((a for a in aliases if a in columns), None)


def resolve_aliases(df: DataFrame, spec: SourceSpec) -> DataFrame:
    """Rename the first alias present to the canonical column when it is absent."""
    source = alias_source(df.columns, spec.canonical, spec.aliases)
    if source is None or source == spec.canonical:
        return df
    return df.withColumnRenamed(source, spec.canonical)


def check_required(df: DataFrame, spec: SourceSpec) -> None:
    missing = [c for c in spec.required if c not in df.columns]
    if missing:
        raise SchemaError(f"source {spec.name!r} lacks required columns {missing}")


def _is_text(dtype: T.DataType) -> bool:
    return isinstance(dtype, T.StringType)


def _is_timestamp_text(name: str, dtype: T.DataType, spec: SourceSpec) -> bool:
    if not _is_text(dtype) or name in spec.integers or name in spec.money:
        return False
    return name in spec.timestamps or any(k in name for k in DATE_NAME_KEYWORDS)


def _typed_column(name: str, dtype: T.DataType, spec: SourceSpec):
    col = F.col(f"`{name}`")
    if name in spec.integers:
        out = parse_whole_number(col) if _is_text(dtype) else col.cast("bigint")
    elif name in spec.money:
        out = parse_money(null_tokens(col) if _is_text(dtype) else col)
    elif name in spec.timestamps:
        out = col.cast("timestamp_ntz")
    elif _is_text(dtype):
        out = null_tokens(col)
    else:
        out = col
    return out.alias(name)


def type_source(df: DataFrame, spec: SourceSpec, fallback: str = "value") -> DataFrame:
    """Normalise headers, resolve aliases, check required columns, then type every column.

    Date text (columns named like dates, or declared timestamps stored as text)
    is parsed by ``with_timestamps``; names containing 'expiry' use the
    month/year expiry rule.  ``fallback="column"`` accepts ISO-8601 text in a
    date column only when no value of the column has one of the fixed shapes
    (see ``with_column_fallback``); the default decides per value.
    """
    df = resolve_aliases(normalize_columns(df), spec)
    check_required(df, spec)
    fields = df.schema.fields
    stamps = [f.name for f in fields if _is_timestamp_text(f.name, f.dataType, spec)]
    plain = df.select(*[F.col(f"`{f.name}`") if f.name in stamps else _typed_column(f.name, f.dataType, spec)
                        for f in fields])
    if fallback == "column":
        dates = [n for n in stamps if "expiry" not in n]
        plain = with_column_fallback(plain, {n: F.col(f"`{n}`") for n in dates})
        stamps = [n for n in stamps if n not in dates]
    elif fallback != "value":
        raise ValueError(f"fallback must be 'value' or 'column', not {fallback!r}")
    return with_timestamps(plain, {n: F.col(f"`{n}`") for n in stamps},
                           frozenset(n for n in stamps if "expiry" in n))
