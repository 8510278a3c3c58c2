"""Generic operators on small hand-made tables, odd rows included."""

import datetime as dt

from pyspark.sql import functions as F

from starkit.functions.temporal import with_column_fallback, with_timestamps
from starkit.operators.relational import (
    append_inferred_members,
    left_enrich,
    pad_missing_columns,
    pick_description_column,
    select_existing,
    union_keys,
)
from starkit.operators.versions import dedupe_by_key, latest_versions
from starkit.sources.files import read_csv, text_schema, write_csv


def test_select_pad_and_pick(spark):
    df = spark.createDataFrame([(1, "Web", "Toile")], "code long, english_description string, french string")
    assert select_existing(df, ["missing", "french", "code"]).columns == ["french", "code"]
    padded = pad_missing_columns(df, {"extra": "bigint", "code": "bigint"})
    assert padded.columns[-1] == "extra" and padded.first()["extra"] is None
    picked = pick_description_column(df.drop("english_description"), ["english_description", "french"], "desc")
    assert picked.first()["desc"] == "Toile"


def test_left_enrich_null_keys_match_and_fan_out(spark):
    left = spark.createDataFrame([(1, "a"), (None, "b"), (2, "c")], "k long, v string")
    right = spark.createDataFrame([(1, "x"), (1, "y"), (None, "z")], "k long, v string")
    rows = sorted(left_enrich(left, right, "k").collect(), key=str)
    assert len(rows) == 4
    assert {tuple(r) for r in rows} == {(1, "a", "x"), (1, "a", "y"), (None, "b", "z"), (2, "c", None)}


def test_union_keys_and_inferred_members(spark):
    a = spark.createDataFrame([(1,), (None,), (2,)], "user_id long")
    b = spark.createDataFrame([(2, "p"), (3, "q")], "user_id long, other string")
    assert sorted(r[0] for r in union_keys([a, b], "user_id").collect()) == [1, 2, 3]
    dim = spark.createDataFrame([(1, "x")], "user_id long, email string")
    grown = append_inferred_members(dim, b, "user_id").collect()
    assert sorted((r["user_id"], r["email"]) for r in grown) == [(1, "x"), (2, None), (3, None)]


def test_latest_and_first_per_key(spark):
    t = dt.datetime
    rows = [(1, t(2024, 1, 1), "old"), (1, t(2024, 1, 2), "new"), (1, t(2024, 1, 2), "new"), (2, t(2024, 1, 1), None),
            (None, t(2024, 1, 3), "nokey")]
    df = spark.createDataFrame(rows, "id long, at timestamp_ntz, v string")
    latest = {r["id"]: r["v"] for r in latest_versions(df, "id", "at").collect()}
    assert latest == {1: "new", 2: None}
    first = {r["id"]: r["v"] for r in dedupe_by_key(df, "id", [F.col("at").asc()]).collect()}
    assert first[1] == "old"


def test_column_fallback_nulls_iso_when_a_plain_date_exists(spark):
    mixed = spark.createDataFrame([("2024-03-02",), ("2024-03-02T00:00:00.000-06:00",)], "v string")
    per_value = [r["t"] for r in with_timestamps(mixed, {"t": F.col("v")}).collect()]
    per_column = [r["t"] for r in with_column_fallback(mixed, {"t": F.col("v")}).collect()]
    assert per_value == [dt.datetime(2024, 3, 2)] * 2
    assert per_column == [dt.datetime(2024, 3, 2), None]
    iso_only = spark.createDataFrame([("2024-03-02T00:00:00.000-06:00",)], "v string")
    assert with_column_fallback(iso_only, {"v": F.col("v")}).first()["v"] == dt.datetime(2024, 3, 2)


def test_consecutive_pairs_with_a_hot_key(spark):
    from pyspark.sql import Window

    from starkit.operators.sequences import consecutive_pairs

    # One key with 300,000 rows, some at the same instant, beside small keys; compare with a plain window.
    df = spark.range(300_600).selectExpr(
        "IF(id < 300000, 1, id % 200 + 2) AS k", "timestamp_ntz'2024-01-01' + make_dt_interval(0, 0, id * 7 DIV 3) AS t",
        "id", "xxhash64(id) % 5 AS v")
    w = Window.partitionBy("k").orderBy("t", "id")
    want = df.select("k", F.lag("v").over(w).alias("prev_v"), "v").where("prev_v IS NOT NULL")
    counts = {tuple(r) for r in want.groupBy("k", "prev_v", "v").count().collect()}
    for _ in range(3):
        got = consecutive_pairs(df, "k", ["t", "id"], "v")
        assert {tuple(r) for r in got.groupBy("k", "prev_v", "v").count().collect()} == counts


def test_model_keeps_existing_profile_columns(spark):
    from starkit.plans.model import build_dim_channel, build_dim_user

    # A profile extract without e-mail: the other attributes are kept, e-mail is NULL.
    users = spark.createDataFrame([(1, "10.0.0.1", "@a")], "user_id long, ip_address string, social_media_handle string")
    empty = spark.createDataFrame([], "user_id long")
    sessions = spark.createDataFrame([(2,)], "user_id long")
    rows = sorted(build_dim_user(users, empty, sessions).collect(), key=lambda r: r["user_id"])
    assert [tuple(r) for r in rows] == [(1, "10.0.0.1", "@a", None), (2, None, None, None)]
    channels = spark.createDataFrame([("WEB", "Web")], "channel_code string, english_description string")
    assert build_dim_channel(channels).columns == ["channel_code", "english_description", "french_description"]


def test_date_columns_are_found_by_name(spark):
    from starkit.sources.specs import SourceSpec
    from starkit.sources.typing import type_source

    raw = spark.createDataFrame([("1", "2024-03-02", "12")], "ID string, `Signup Date` string, lifetime_value string")
    typed = type_source(raw, SourceSpec(name="t", columns=(), integers=("id",)))
    assert [f.dataType.simpleString() for f in typed.schema.fields] == ["bigint", "timestamp_ntz", "timestamp_ntz"]
    assert typed.columns == ["id", "signup_date", "lifetime_value"]


def test_type_source_column_fallback(spark):
    from starkit.sources.specs import SourceSpec
    from starkit.sources.typing import type_source

    raw = spark.createDataFrame([("2024-03-02",), ("2024-03-02T00:00:00.000-06:00",)], "start_date string")
    spec = SourceSpec(name="t", columns=("start_date",))
    per_value = [r[0] for r in type_source(raw, spec).collect()]
    per_column = [r[0] for r in type_source(raw, spec, fallback="column").collect()]
    assert per_value == [dt.datetime(2024, 3, 2)] * 2
    assert per_column == [dt.datetime(2024, 3, 2), None]


def test_partitioned_parquet_prunes_folders(spark, tmp_path):
    from starkit.sources.files import write_parquet

    df = spark.createDataFrame([(1, "2024-01"), (2, "2024-02")], "id long, month string")
    path = write_parquet(df, str(tmp_path / "t"), partition_by=["month"])
    back = spark.read.parquet(path).where(F.col("month") == "2024-02")
    assert [r["id"] for r in back.collect()] == [2]
    assert "PartitionFilters: [isnotnull(month" in back._jdf.queryExecution().executedPlan().toString()


def test_keyed_table_merge_is_idempotent_and_order_free(spark, tmp_path):
    from starkit.operators.keyed_table import compact, read_current, write_delta

    t = dt.datetime
    early = spark.createDataFrame([(1, t(2024, 1, 2), "b"), (2, t(2024, 1, 1), "x")], "id long, at timestamp_ntz, v string")
    late = spark.createDataFrame([(1, t(2024, 1, 1), "a"), (3, t(2024, 1, 5), "z")], "id long, at timestamp_ntz, v string")
    path = str(tmp_path / "keyed")
    write_delta(early, path, 1, "id", "at")
    write_delta(late, path, 2, "id", "at")
    write_delta(late, path, 2, "id", "at")
    state = {r["id"]: r["v"] for r in read_current(spark, path, "id", "at").collect()}
    assert state == {1: "b", 2: "x", 3: "z"}
    base = compact(spark, path, str(tmp_path / "keyed2"), "id", "at")
    assert {r["id"]: r["v"] for r in read_current(spark, base, "id", "at").collect()} == state


def test_components_of_paths_and_rings(spark):
    from starkit.operators.components import component_roots

    links = [(i, i + 1) for i in range(40)] + [(100, 120), (120, 110), (110, 100), (5, 5)]
    found = component_roots(spark.createDataFrame([*links, (None, 3)], "a long, b long"))
    assert {r.node: r.root for r in found.collect()} == {**{i: 0 for i in range(1, 41)}, 110: 100, 120: 100}


def test_one_task_writes_several_csv_files(spark, tmp_path):
    path = write_csv(spark.range(500_001).coalesce(1), str(tmp_path / "numbers"))
    rows = read_csv(spark, path, text_schema(["id"]))
    assert len(rows.inputFiles()) == 2 and rows.distinct().count() == 500_001


def test_csv_files_are_smaller_than_their_text(spark, tmp_path):
    path = write_csv(spark.range(20_000).selectExpr("id", "'2024-03-02T14:23:11.000000' AS at").coalesce(1), str(tmp_path / "stamps"))
    sizes = spark.read.format("binaryFile").option("pathGlobFilter", "*.csv*").load(path).agg(F.sum("length")).first()[0]
    assert sizes < 20_000 * len("2024-03-02T14:23:11.000000") / 3
    assert read_csv(spark, path, text_schema(["id", "at"])).distinct().count() == 20_000
