"""A user dimension that is current before all profiles have arrived.

A user known from sessions or registrations only has a placeholder without attributes, which gives way to
the first profile that arrives.  Deliveries have names; each may bring profiles, tables that mention users,
or both.

The table at a path consists of the profiles, a folder for each delivery; the placeholders as each delivery
left them; and the log of deliveries, written last.  Readers follow the log, so they see a delivery whole or
not at all, and one that stopped midway is simply applied again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starkit.operators.relational import append_inferred_members, union_keys
from starkit.plans.incremental import read_if_present
from starkit.plans.model import COLUMN_TYPES, PROFILE_COLUMNS, conform
from starkit.sources.files import BATCH_COLUMN, write_batches, write_parquet

KEY = "user_id"
PROFILE_SCHEMA = ", ".join(f"{name} {COLUMN_TYPES[name]}" for name in PROFILE_COLUMNS)


def _deliveries(spark: SparkSession, path: str) -> list[str]:
    """Names of the applied deliveries in order."""
    return [row.delivery for row in read_if_present(spark, f"{path}/log", "delivery string, place int").orderBy("place").collect()]


def _stored(spark: SparkSession, path: str, deliveries: list[str]) -> tuple[DataFrame, DataFrame]:
    """(profiles of these deliveries, placeholders that the last of them left)."""
    profiles = read_if_present(spark, f"{path}/profiles", f"{PROFILE_SCHEMA}, {BATCH_COLUMN} string")
    waiting = read_if_present(spark, f"{path}/placeholders/{deliveries[-1] if deliveries else None}", f"{KEY} bigint")
    return profiles.where(F.col(BATCH_COLUMN).isin(deliveries)).drop(BATCH_COLUMN), waiting


def read_members(spark: SparkSession, path: str) -> DataFrame:
    """The current dimension: the profile columns, and ``inferred`` for placeholders."""
    profiles, waiting = _stored(spark, path, _deliveries(spark, path))
    return profiles.withColumn("inferred", F.lit(False)).unionByName(
        waiting.withColumn("inferred", F.lit(True)), allowMissingColumns=True)


def deliver_members(spark: SparkSession, path: str, delivery: str, profiles: DataFrame | None = None,
                    seen_in: tuple[DataFrame, ...] = ()) -> None:
    """Apply a delivery of typed profiles, and of tables that mention users, to the dimension at ``path``.

    Repeated profile rows all stay; rows without a user id are left out.  A delivery that the log has is
    skipped.  Only ids are compared, and old profiles are not written again.
    """
    done = _deliveries(spark, path)
    if delivery in done:
        return
    waiting = _stored(spark, path, done)[1]
    if profiles is not None:
        own = conform(profiles, PROFILE_COLUMNS).where(F.col(KEY).isNotNull())
        write_batches(own.withColumn(BATCH_COLUMN, F.lit(delivery)), f"{path}/profiles")
    known = _stored(spark, path, [*done, delivery])[0].select(KEY).distinct()
    members = known.withColumn("known", F.lit(True)).unionByName(waiting.join(known, KEY, "left_anti"), allowMissingColumns=True)
    if seen_in:
        members = append_inferred_members(members, union_keys(list(seen_in), KEY), KEY)
    write_parquet(members.where("known IS NULL").select(KEY), f"{path}/placeholders/{delivery}")
    spark.createDataFrame([(delivery, len(done))], "delivery string, place int").coalesce(1).write.mode("append").parquet(f"{path}/log")
