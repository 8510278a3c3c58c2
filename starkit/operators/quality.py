"""Data-quality checks as DataFrames of (check, status, detail).

Not-null and date-order checks on one table are fused into a single aggregate
(one pass per table, not one per check).  The foreign-key checks of a table
anti-join its distinct keys, taken in one more pass, with those of the parents.  Each
result row carries an ordinal so the report keeps the declared order.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class NotNull:
    table: str
    column: str


@dataclass(frozen=True)
class ForeignKey:
    child: str
    child_column: str
    parent: str
    parent_column: str


@dataclass(frozen=True)
class DateOrder:
    table: str
    start: str
    end: str


def check_text(check) -> str:
    if isinstance(check, NotNull):
        return f"{check.table}: {check.column} not null"
    if isinstance(check, ForeignKey):
        return (f"FK {check.child} -> {check.parent}: {check.child_column} in child exists "
                f"in parent {check.parent_column}")
    return f"{check.table}: {check.start} <= {check.end}"


def detail_label(check) -> str:
    if isinstance(check, NotNull):
        return "null_count"
    if isinstance(check, ForeignKey):
        return "missing_keys_count"
    return "violations"


def _applicable(check, tables: dict[str, DataFrame]) -> bool:
    """A check on an absent table or column produces no row."""
    if isinstance(check, NotNull):
        return check.table in tables and check.column in tables[check.table].columns
    if isinstance(check, ForeignKey):
        return (check.child in tables and check.parent in tables
                and check.child_column in tables[check.child].columns
                and check.parent_column in tables[check.parent].columns)
    return (check.table in tables and check.start in tables[check.table].columns
            and check.end in tables[check.table].columns)


def _count_expr(check):
    if isinstance(check, NotNull):
        return F.count_if(F.col(check.column).isNull())
    return F.count_if(F.col(check.start).isNotNull() & F.col(check.end).isNotNull()
                      & (F.col(check.start) > F.col(check.end)))


def _missing_key_counts(child: DataFrame, checks: list, tables: dict[str, DataFrame]) -> DataFrame:
    """(ordinal, n) of distinct child keys without a parent, from one scan of the child for all its foreign keys."""
    keys = [F.struct(F.lit(o).alias("ordinal"), F.col(c.child_column).cast("string").alias("key")) for o, c in checks]
    seen = child.select(F.inline(F.array(*keys))).where("key IS NOT NULL").distinct()
    parents = reduce(DataFrame.unionByName, [
        tables[c.parent].select(F.lit(o).alias("ordinal"), F.col(c.parent_column).cast("string").alias("key"))
        for o, c in checks]).where("key IS NOT NULL").distinct()
    return seen.join(parents, ["ordinal", "key"], "left_anti").groupBy("ordinal").agg(F.count(F.lit(1)).alias("n"))


def _counts(checks: list, tables: dict[str, DataFrame]) -> list[DataFrame]:
    """(ordinal, n) rows: two scans of a table at most, one for its row checks and one for its foreign keys."""
    parts = []
    row_checks: dict[str, list] = {}
    key_checks: dict[str, list] = {}
    for ordinal, check in checks:
        if isinstance(check, ForeignKey):
            key_checks.setdefault(check.child, []).append((ordinal, check))
        else:
            row_checks.setdefault(check.table, []).append((ordinal, check))
    for table, own in row_checks.items():
        wide = tables[table].agg(*[_count_expr(c).alias(f"c{o}") for o, c in own])
        stack = ", ".join(f"{o}, c{o}" for o, _ in own)
        parts.append(wide.selectExpr(f"stack({len(own)}, {stack}) as (ordinal, n)"))
    return parts + [_missing_key_counts(tables[child], own, tables) for child, own in key_checks.items()]


def count_failures(checks: list, tables: dict[str, DataFrame]) -> DataFrame:
    """(ordinal, n): how much fails each applicable check, by its place in ``checks``."""
    numbered = [(i, c) for i, c in enumerate(checks) if _applicable(c, tables)]
    return reduce(DataFrame.unionByName, [p.select(F.col("ordinal").cast("int"), F.col("n").cast("bigint"))
                                          for p in _counts(numbered, tables)])


def report_checks(checks: dict[int, object], counts: DataFrame) -> DataFrame:
    """check, status and detail of each numbered check, in order; one without a count has no failures."""
    labels = counts.sparkSession.createDataFrame(
        [(i, check_text(c), detail_label(c)) for i, c in checks.items()], "ordinal int, check string, label string")
    # At most one count per declared check: bounded by the check list, not by the data.
    joined = labels.join(F.broadcast(counts), "ordinal", "left").withColumn("n", F.coalesce("n", F.lit(0)))
    return (joined.orderBy("ordinal")
            .select("check",
                    F.when(F.col("n") == 0, F.lit("PASS")).otherwise(F.lit("FAIL")).alias("status"),
                    F.concat(F.col("label"), F.lit("="), F.col("n").cast("string")).alias("detail")))


def run_checks(checks: list, tables: dict[str, DataFrame]) -> DataFrame:
    """Run the applicable checks; returns check, status, detail in declared order."""
    return report_checks({i: c for i, c in enumerate(checks) if _applicable(c, tables)}, count_failures(checks, tables))


def failing(report: DataFrame) -> DataFrame:
    """Report rows whose status is not exactly 'PASS' (a NULL status fails too)."""
    return report.where(~F.col("status").eqNullSafe(F.lit("PASS")))


class DataQualityError(RuntimeError):
    """Raised by a gate when some data-quality check did not pass."""


def enforce(report: DataFrame) -> None:
    """Fail when any check did not pass, listing the failing checks."""
    bad = failing(report).collect()
    if bad:
        lines = "\n".join(f"{r['check']}: {r['status']} ({r['detail']})" for r in bad)
        raise DataQualityError(f"{len(bad)} data-quality checks did not pass:\n{lines}")
