"""Key-level relational operators: key sets, orphans and missing keys."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_keys(df: DataFrame, key: str, alias: str | None = None) -> DataFrame:
    """Distinct non-NULL values of ``key`` (partial aggregation before the shuffle)."""
    return df.select(F.col(key).alias(alias or key)).where(F.col(alias or key).isNotNull()).distinct()


def union_keys(tables: list[DataFrame], key: str) -> DataFrame:
    """Distinct non-NULL ``key`` over every table that has the column."""
    parts = [t.select(key).where(F.col(key).isNotNull()) for t in tables if key in t.columns]
    return reduce(DataFrame.unionByName, parts).distinct()


def orphan_rows(child: DataFrame, parent: DataFrame, key: str, parent_key: str | None = None) -> DataFrame:
    """Child rows whose key equals no non-NULL parent key; NULL-key rows included."""
    parent_keys = distinct_keys(parent, parent_key or key, "__parent_key")
    return child.join(parent_keys, child[key] == parent_keys["__parent_key"], "left_anti")


def missing_keys(child: DataFrame, child_key: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Distinct non-NULL child keys that the parent does not have."""
    keys = distinct_keys(child, child_key, "__child_key")
    parent_keys = distinct_keys(parent, parent_key, "__parent_key")
    return keys.join(parent_keys, keys["__child_key"] == parent_keys["__parent_key"], "left_anti")


def select_existing(df: DataFrame, columns) -> DataFrame:
    """Project the requested columns that exist, in the requested order."""
    return df.select(*[F.col(f"`{c}`") for c in columns if c in df.columns])


def pad_missing_columns(df: DataFrame, schema: dict[str, str]) -> DataFrame:
    """Add each absent column of ``schema`` (name -> type) as a typed NULL."""
    missing = {name: F.lit(None).cast(dtype) for name, dtype in schema.items() if name not in df.columns}
    return df.withColumns(missing) if missing else df


def pick_description_column(df: DataFrame, candidates, out: str) -> DataFrame:
    """Expose the first candidate column that exists (not a per-row coalesce) as ``out``;
    NULL when none exists."""
    chosen = next((c for c in candidates if c in df.columns), None)
    return df.withColumn(out, F.col(f"`{chosen}`") if chosen else F.lit(None).cast("string"))


def left_enrich(left: DataFrame, right: DataFrame, key: str, suffixes=("", "_right")) -> DataFrame:
    """Left join on ``key`` where NULL matches NULL; every left row is kept and
    duplicate right keys fan out.  Colliding right columns get ``suffixes[1]``
    (left ones ``suffixes[0]``)."""
    left_suffix, right_suffix = suffixes
    clashes = [c for c in right.columns if c != key and c in left.columns]
    lhs = left.withColumnsRenamed({c: c + left_suffix for c in clashes}) if left_suffix else left
    rhs = right.withColumnsRenamed({**{c: c + right_suffix for c in clashes}, key: "__enrich_key"})
    joined = lhs.join(rhs, lhs[key].eqNullSafe(rhs["__enrich_key"]), "left")
    return joined.drop("__enrich_key")


def append_inferred_members(dim: DataFrame, fact: DataFrame, key: str) -> DataFrame:
    """Add a row with NULL attributes for each non-NULL fact key the dimension lacks."""
    missing = missing_keys(fact, key, dim, key).select(F.col("__child_key").alias(key))
    return dim.unionByName(missing, allowMissingColumns=True)


def orphan_row_count(child: DataFrame, parent: DataFrame, key: str, parent_key: str | None = None) -> int:
    """Number of child rows whose key equals no non-NULL parent key (NULL keys count).

    Rows are counted per key first, so the anti-join sees one row per key and a
    key holding a large share of the child costs nothing extra.
    """
    per_key = child.groupBy(key).agg(F.count(F.lit(1)).alias("__rows"))
    parent_keys = distinct_keys(parent, parent_key or key, "__parent_key")
    unmatched = per_key.join(parent_keys, per_key[key] == parent_keys["__parent_key"], "left_anti")
    return unmatched.agg(F.coalesce(F.sum("__rows"), F.lit(0))).first()[0]
