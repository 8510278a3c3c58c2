"""Streaming jobs over session exports landing as files.

Each job reads the export folder as a stream with a declared schema and keeps
its progress in a checkpoint, so a stopped job resumes where it left off.
Outputs are written per micro-batch id (overwriting), which makes a replayed
batch harmless: the end state equals that of an uninterrupted run.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from starkit.functions.numeric import parse_whole_number
from starkit.functions.temporal import with_timestamps
from starkit.functions.text import null_tokens
from starkit.operators.keyed_table import BATCH_COLUMN, delta_path, read_current, write_delta
from starkit.plans.insights import with_channel_group
from starkit.plans.model import session_fact_columns
from starkit.sources.specs import SOURCE_SPECS
from starkit.sources.typing import type_source

# Schema of a raw session export file.
SESSION_EXPORT_SCHEMA = T.StructType([
    T.StructField("play_session_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("start_datetime", T.StringType()),
    T.StructField("end_datetime", T.StringType()),
    T.StructField("channel_code", T.StringType()),
    T.StructField("status_code", T.StringType()),
    T.StructField("total_score", T.StringType()),
    T.StructField("extracted_at", T.TimestampNTZType()),
])

SESSION_KEY = "play_session_id"
ORDER_COLUMN = "extracted_at"
# Keeps the state of a stream on the executors' disks; Spark's default keeps all of it in their memory.
DISK_STATE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def read_exports(spark: SparkSession, source_dir: str, max_files_per_trigger: int = 1) -> DataFrame:
    """The export folder as a stream, oldest files first."""
    return (spark.readStream.schema(SESSION_EXPORT_SCHEMA)
            .option("maxFilesPerTrigger", max_files_per_trigger)
            .parquet(source_dir))


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


@contextmanager
def _state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state on disk; one that resumes stays with the store it began with."""
    key = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(key)
    spark.conf.set(key, DISK_STATE)
    try:
        yield
    finally:
        spark.conf.set(key, before)


def typed_sessions(raw: DataFrame) -> DataFrame:
    """Session export rows typed as the session fact, keeping extracted_at."""
    typed = type_source(raw, SOURCE_SPECS["user_play_session"])
    return typed.select(*session_fact_columns(typed, keep_extracted_at=True))


def with_rejection(raw: DataFrame) -> DataFrame:
    """Rows with typed times and score, their raw text and the first rejection reason (NULL when accepted)."""
    keep = raw.select("*", F.col("start_datetime").alias("start_text"), F.col("end_datetime").alias("end_text"),
                      F.col("total_score").alias("score_text"))
    typed = with_timestamps(keep, {"start_datetime": F.col("start_datetime"),
                                   "end_datetime": F.col("end_datetime")}).withColumn("total_score", parse_whole_number(F.col("score_text")))
    reason = (F.when(F.col("start_datetime").isNull(), F.lit("bad_start"))
              .when(null_tokens(F.col("end_text")).isNotNull() & F.col("end_datetime").isNull(), F.lit("bad_end"))
              .when(null_tokens(F.col("score_text")).isNotNull() & F.col("total_score").isNull(), F.lit("bad_score")))
    return typed.withColumn("reason", reason)


def ingest_sessions(spark: SparkSession, source_dir: str, table_path: str, quarantine_path: str,
                    checkpoint_path: str, max_files_per_trigger: int = 1) -> None:
    """Validate streamed exports: rejected rows go to quarantine with their reason, accepted
    rows are merged into the keyed session table.  Runs until the available input is done."""

    def process(batch: DataFrame, batch_id: int) -> None:
        flagged = with_rejection(batch).persist()
        rejected = flagged.where(F.col("reason").isNotNull()).select(
            "play_session_id", "extracted_at", "reason", "start_text", "end_text", "score_text")
        rejected.write.mode("overwrite").parquet(delta_path(quarantine_path, batch_id))
        accepted = flagged.where(F.col("reason").isNull()).select(
            "play_session_id", "user_id", "start_datetime", "end_datetime",
            null_tokens(F.col("channel_code")).alias("channel_code"),
            null_tokens(F.col("status_code")).alias("status_code"),
            "total_score", "extracted_at")
        rows = accepted.select(*session_fact_columns(accepted, keep_extracted_at=True))
        write_delta(rows, table_path, batch_id, SESSION_KEY, ORDER_COLUMN)
        flagged.unpersist()

    query = (read_exports(spark, source_dir, max_files_per_trigger).writeStream
             .foreachBatch(process).option("checkpointLocation", checkpoint_path)
             .trigger(availableNow=True).start())
    _run(query)


def current_sessions(spark: SparkSession, table_path: str) -> DataFrame:
    """The keyed session table: the accepted row with the greatest extracted_at per session."""
    return read_current(spark, table_path, SESSION_KEY, ORDER_COLUMN)


def quarantine(spark: SparkSession, quarantine_path: str) -> DataFrame:
    return spark.read.parquet(quarantine_path).drop(BATCH_COLUMN)


def stream_sessions_by_channel(spark: SparkSession, source_dir: str, channel_code: DataFrame,
                               counts_path: str, checkpoint_path: str, max_files_per_trigger: int = 1) -> None:
    """Keep session counts per channel group current as exports stream in.

    The streaming state holds one count per raw channel code (a handful of
    rows); each batch publishes a complete snapshot per group under its batch id.
    """
    per_code = (read_exports(spark, source_dir, max_files_per_trigger)
                .select(null_tokens(F.col("channel_code")).alias("channel_code"), SESSION_KEY)
                .groupBy("channel_code").agg(F.count(SESSION_KEY).alias("n")))

    def publish(batch: DataFrame, batch_id: int) -> None:
        counts = (with_channel_group(batch, channel_code).groupBy("channel_group")
                  .agg(F.sum("n").cast("bigint").alias("session_count")))
        counts.write.mode("overwrite").parquet(delta_path(counts_path, batch_id))

    query = (per_code.writeStream.outputMode("complete").foreachBatch(publish)
             .option("checkpointLocation", checkpoint_path).trigger(availableNow=True).start())
    _run(query)


def latest_channel_counts(spark: SparkSession, counts_path: str) -> DataFrame:
    """The most recent complete snapshot of counts per channel group."""
    snapshots = spark.read.parquet(counts_path)
    last = snapshots.agg(F.max(BATCH_COLUMN).alias("__last"))
    # last is a single-row aggregate.
    return (snapshots.join(F.broadcast(last), snapshots[BATCH_COLUMN] == last["__last"])
            .select("channel_group", "session_count"))


def stream_player_last_seen(spark: SparkSession, source_dir: str, pairs_path: str, checkpoint_path: str,
                            max_files_per_trigger: int = 1) -> None:
    """Streaming state per (player, session): latest start and latest export.

    State is keyed by player and session, so a player with a huge history (a
    load-test account) spreads over many keys instead of one unbounded group.  It
    grows with every session ever seen and is therefore kept on disk.
    Updated keys of each batch are written as that batch's delta.
    """
    typed = typed_sessions(read_exports(spark, source_dir, max_files_per_trigger))
    pairs = (typed.where(F.col("user_id").isNotNull()).groupBy("user_id", SESSION_KEY)
             .agg(F.max("start_datetime").alias("last_start"), F.max(ORDER_COLUMN).alias("last_extracted_at")))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(delta_path(pairs_path, batch_id))

    with _state_on_disk(spark):
        query = (pairs.writeStream.outputMode("update").foreachBatch(publish)
                 .option("checkpointLocation", checkpoint_path).trigger(availableNow=True).start())
    _run(query)


def players_last_seen(spark: SparkSession, pairs_path: str) -> DataFrame:
    """Per player: latest session start, distinct sessions seen, latest export."""
    pairs = (spark.read.parquet(pairs_path).groupBy("user_id", SESSION_KEY)
             .agg(F.max("last_start").alias("last_start"), F.max("last_extracted_at").alias("last_extracted_at")))
    return pairs.groupBy("user_id").agg(F.max("last_start").alias("last_start"),
                                        F.count(F.lit(1)).alias("session_ids"),
                                        F.max("last_extracted_at").alias("last_extracted_at"))


def _event_time(ntz):
    """The wall clock as an event-time instant (microseconds since the epoch, zone-free)."""
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", F.expr(EPOCH), ntz))


def _wall_clock(instant):
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), F.expr(EPOCH))


def stream_hourly_sessions(spark: SparkSession, source_dir: str, output_path: str, checkpoint_path: str,
                           lateness: str = "2 hours", max_files_per_trigger: int = 1) -> None:
    """Hourly session counts by start time.

    Starts later than their own export are mistakes and left out; one of them would
    move the watermark past all that follows.  The watermark is the latest start seen minus ``lateness``.  An hour is closed
    and written once the watermark passes its end; a row is dropped when its hour
    had already closed under the watermark in force before its micro-batch.  The
    file sink commits each batch once, so a restart does not write an hour twice.
    """
    typed = typed_sessions(read_exports(spark, source_dir, max_files_per_trigger))
    events = typed.where(F.col("start_datetime") <= F.col(ORDER_COLUMN)).select(
        _event_time(F.col("start_datetime")).alias("event_time"), SESSION_KEY)
    hourly = (events.withWatermark("event_time", lateness)
              .groupBy(F.window("event_time", "1 hour")).agg(F.count(F.lit(1)).alias("sessions"))
              .select(_wall_clock(F.col("window.start")).alias("hour_start"),
                      _wall_clock(F.col("window.end")).alias("hour_end"), "sessions"))
    query = (hourly.writeStream.outputMode("append").format("parquet").option("path", output_path)
             .option("checkpointLocation", checkpoint_path).trigger(availableNow=True).start())
    _run(query)


def job_folders(root: str) -> dict[str, str]:
    """Standard sub-folders of one streaming job's working folder."""
    return {name: os.path.join(root, name) for name in ("table", "quarantine", "checkpoint", "output")}
