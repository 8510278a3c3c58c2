"""Personal data in a published warehouse: erasing players, and copies with pseudonyms."""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starkit.operators.relational import distinct_keys
from starkit.plans.insights import count_plan_adoption, count_sessions_by_channel
from starkit.plans.lookups import plan_lookup
from starkit.plans.model import MODEL_TABLES
from starkit.plans.warehouse import INSIGHT_SCHEMAS, INSIGHT_TABLES, PUBLISHED_TABLES, dq_report_of, publish_all
from starkit.sources.files import read_published, write_parquet

# --- Erasure ------------------------------------------------------------------------


def _without(rows: DataFrame, key: str, gone: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows that stay, rows that go): those whose key is among the ids in ``gone``."""
    ids = gone.select(F.col(key).alias("__gone"))
    return rows.join(ids, F.col(key) == F.col("__gone"), "left_anti"), rows.join(ids, F.col(key) == F.col("__gone"), "left_semi")


def remaining_tables(tables: dict[str, DataFrame], players: DataFrame) -> dict[str, DataFrame]:
    """The warehouse's tables without the players whose ``user_id`` is given, and without what only they had.

    A plan period goes if its registration belongs to them alone, a payment detail if only such periods use
    it.  Null ids match nothing, and repeated rows stay or go together.  Quality results and insights are new.
    """
    players = distinct_keys(players, "user_id")
    left = dict(tables)
    for name in ("dim_user", "fact_play_session"):
        left[name], _ = _without(tables[name], "user_id", players)
    left["dim_user_registration"], gone = _without(tables["dim_user_registration"], "user_id", players)
    for name, key, parent in (("fact_user_plan", "user_registration_id", "dim_user_registration"),
                              ("fact_payment_detail", "payment_detail_id", "fact_user_plan")):
        orphaned = distinct_keys(gone, key).join(distinct_keys(left[parent], key), key, "left_anti")
        left[name], gone = _without(tables[name], key, orphaned)
    return left


def erase_players(spark: SparkSession, root: str, players: DataFrame, request: str) -> DataFrame:
    """Erase players from the warehouse published at ``root``; returns table_name, rows_before, rows_after.

    All remaining tables are first written below ``root`` under the name of the request, the counts last, and
    only then published over the old ones.  A run that stopped is repeated with the same name: it goes on from
    those tables once they are complete, and from the untouched warehouse otherwise.
    """
    stage = f"{root}/requests/{request}"
    names = (*MODEL_TABLES, "dq_results", *INSIGHT_TABLES)
    try:
        before = {row.name: row.n for row in spark.read.parquet(f"{stage}/before").collect()}  # a row for each output
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        old = {name: read_published(spark, root, name) for name in PUBLISHED_TABLES}
        insights = {name: read_published(spark, root, name, "csv", INSIGHT_SCHEMAS[name]) for name in INSIGHT_TABLES}
        before = {name: df.count() for name, df in {**old, **insights}.items()}  # Parquet counts come from the file footers
        for name, df in remaining_tables({name: old[name] for name in MODEL_TABLES}, players).items():
            write_parquet(df, f"{stage}/{name}")
        write_parquet(spark.createDataFrame(list(before.items()), "name string, n bigint").coalesce(1), f"{stage}/before")
    left = {name: spark.read.parquet(f"{stage}/{name}") for name in MODEL_TABLES}
    plans = plan_lookup(left["dim_plan"].select("plan_id", "payment_frequency_code", "cost_amount"), left["dim_payment_frequency"])
    rows = publish_all({**left, "dq_results": dq_report_of(left),
                        "insight_sessions_by_channel": count_sessions_by_channel(left["fact_play_session"], left["dim_channel"]),
                        "insight_plan_adoption": count_plan_adoption(left["fact_user_plan"], plans)}, root)
    return spark.createDataFrame([(name, before[name], rows[name]["csv"]) for name in names],
                                 "table_name string, rows_before bigint, rows_after bigint")


# --- Pseudonyms ---------------------------------------------------------------------

# Columns that say who somebody is, and the id that stands for the row.
PERSONAL_COLUMNS = {
    "dim_user": ("user_id", ("ip_address", "social_media_handle", "email")),
    "dim_user_registration": ("user_registration_id", ("username", "email", "first_name", "last_name")),
    "fact_payment_detail": ("payment_detail_id", ("payment_method_value",)),
}


def pseudonym(text: Column, key: bytes) -> Column:
    """HMAC-SHA256 of a text under the key, in hexadecimal; null stays null.

    Without the key, even trying all texts there are finds none.  The key should have 32 random bytes or more.
    """
    if not 16 <= len(key) <= 64:
        raise ValueError("the key must have 16 to 64 bytes")
    inner, outer = (F.lit(bytes(b ^ pad for b in key.ljust(64, b"\0"))) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, text.cast("binary")), 256))), 256)


def publish_without_personal_data(spark: SparkSession, root: str, copy_root: str, key: bytes) -> DataFrame:
    """Publish a copy of a warehouse with pseudonyms for personal texts; returns all of them.

    Equal texts get equal pseudonyms in all columns, so joins and counts still work.  The key is used in
    expressions only and written nowhere.  Columns: table_name, column_name, record_id, pseudonym.
    """
    tables = {name: read_published(spark, root, name) for name in PUBLISHED_TABLES}
    for name, (_, columns) in PERSONAL_COLUMNS.items():
        tables[name] = tables[name].withColumns({column: pseudonym(F.col(column), key) for column in columns})
    insights = {name: read_published(spark, root, name, "csv", INSIGHT_SCHEMAS[name]) for name in INSIGHT_TABLES}
    publish_all({**tables, **insights}, copy_root)
    found = []
    for name, (record, columns) in PERSONAL_COLUMNS.items():
        values = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("pseudonym")) for c in columns]))
        found.append(read_published(spark, copy_root, name).select(F.lit(name).alias("table_name"), F.col(record).alias("record_id"),
                                                                  values.alias("v"))
                     .select("table_name", "v.column_name", "record_id", "v.pseudonym").where("pseudonym IS NOT NULL"))
    return reduce(DataFrame.unionByName, found)
