"""CSV deliveries, repeated and partial exports, stopped jobs, and commands that must fail."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from starkit import __main__ as command
from starkit.operators.fingerprint import same_rows
from starkit.operators.versions import latest_versions
from starkit.plans import incremental, members, warehouse
from starkit.sources.extracts import MissingSource, read_csv_extract
from starkit.sources.files import read_published, write_csv
from starkit.sources.tables import load_raw
from starkit.streaming import sessions as streams


def csv_folder(path, **files):
    path.mkdir()
    for name, text in files.items():
        (path / f"{name}.csv").write_text(text, encoding="utf-8", newline="")
    return str(path)


def test_values_stay_under_their_own_header(spark, tmp_path):
    folder = csv_folder(tmp_path / "t", a='ID,Name\n1,"two\nlines, ""quoted"""\n2, padded \n', b='Name,ID\nlast,3\n,4\n', c="ID,Name\n")
    rows = {tuple(r) for r in read_csv_extract(spark, folder).select("ID", "Name").collect()}
    assert rows == {("1", 'two\nlines, "quoted"'), ("2", " padded "), ("3", "last"), ("4", None)}


def test_compressed_files_are_read_beside_plain_ones(spark, tmp_path):
    folder = csv_folder(tmp_path / "t", a="ID,Name\n1,plain\n")
    write_csv(spark.createDataFrame([("packed", "2")], "Name string, ID string"), str(tmp_path / "packed"))
    packed = list((tmp_path / "packed").glob("*.csv.gz"))
    assert packed
    for file in packed:
        (tmp_path / "t" / file.name).write_bytes(file.read_bytes())
    assert {tuple(r) for r in read_csv_extract(spark, folder).select("ID", "Name").collect()} == {("1", "plain"), ("2", "packed")}


def test_session_scores_are_typed_once_for_validation_and_table(spark, small_root):
    flagged = streams.with_rejection(load_raw(spark, small_root, "user_play_session"))
    assert dict(flagged.dtypes)["total_score"] == "bigint"
    assert flagged.where("reason = 'bad_score' AND total_score IS NOT NULL").isEmpty()


@pytest.mark.parametrize("bad", ["ID,Name\n1,a,b\n", "ID,Other\n1,a\n"])
def test_malformed_files_are_errors(spark, tmp_path, bad):
    folder = csv_folder(tmp_path / "t", a="ID,Name\n1,a\n", b=bad)
    with pytest.raises(Exception, match="(?i)malformed|other files have"):
        read_csv_extract(spark, folder).collect()
    with pytest.raises(MissingSource):
        read_csv_extract(spark, str(tmp_path / "absent"))


def test_roundtrip_checks_the_stored_tables(spark, small_root, monkeypatch):
    report, files = warehouse.dq_report_of, []

    def seen(tables):
        files.extend(file for df in tables.values() for file in df.inputFiles())
        return report(tables)

    monkeypatch.setattr(warehouse, "dq_report_of", seen)
    found = warehouse.publish_roundtrip(spark, small_root).collect()
    assert len(found) == 20 and all(r.same_rows and r.rows_read == r.rows_written for r in found)
    assert files and not [file for file in files if small_root in file]


def same_warehouse(spark, left, right):
    for name in warehouse.PUBLISHED_TABLES:
        full = read_published(spark, right, name)
        for fmt in ("parquet", "csv"):
            assert same_rows(full, read_published(spark, left, name, fmt, full.schema)), (name, fmt)
    difference = warehouse.compare_releases(spark, left, right)
    assert difference.where("added_rows + removed_rows > 0 OR rows_before <> rows_after").isEmpty()


def test_refresh_by_batches_equals_a_full_build(spark, small_root, tmp_path, monkeypatch):
    raw = load_raw(spark, small_root, "user_play_session").where("extracted_at >= '2024-12-20'")
    undated = raw.limit(3).withColumn("extracted_at", F.lit(None).cast(raw.schema["extracted_at"].dataType))
    copies = raw.limit(5)  # made-up copies that come in a batch of their own
    out, state, full = (str(tmp_path / name) for name in ("out", "state", "full"))
    day = incremental.export_day()
    late = F.when(F.hour("extracted_at") >= 12, F.concat(day, F.lit("-late"))).otherwise(day)
    batches = raw.unionAll(undated).withColumn("batch_id", late).unionAll(copies.withColumn("batch_id", F.lit("copies")))
    others = warehouse.typed_sources(spark, small_root, [n for n in warehouse.SOURCE_SPECS if n != "user_play_session"])
    first = batches.where("batch_id < '2024-12-25'")
    incremental.refresh_warehouse(first, out, state, others)

    def stop(*args):
        raise RuntimeError("stopped before the log was written")

    with monkeypatch.context() as patched:
        patched.setattr(incremental, "summarise_batches", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            incremental.refresh_warehouse(batches, out, state)
    manifest = incremental.refresh_warehouse(batches, out, state).collect()
    assert incremental.refresh_warehouse(first, out, state).collect() == manifest
    sources = {**others, "user_play_session": incremental.typed_session_rows(raw.unionAll(undated).unionAll(copies))}
    assert warehouse.publish_warehouse(spark, sources, full).manifest.collect() == manifest
    same_warehouse(spark, out, full)
    incremental.refresh_warehouse(first, out, state, others)  # the other extracts come again
    same_warehouse(spark, out, full)


def test_daily_merges_survive_repetition_and_read_without_a_shuffle(spark, small_root, tmp_path):
    raw = load_raw(spark, small_root, "user_play_session").where("extracted_at >= '2024-12-20'")
    merge, path = incremental.merge_daily_batches, str(tmp_path / "keyed")
    for rows in (raw.where("extracted_at < '2024-12-24'"), raw, raw.where("extracted_at < '2024-12-27'")):
        merge(rows, "keyed_sessions", path)
    merged = incremental.read_bucketed(spark, "keyed_sessions", "play_session_id", "extracted_at")
    assert same_rows(latest_versions(incremental.typed_session_rows(raw), "play_session_id", "extracted_at"), merged)
    plan = merged._jdf.queryExecution().executedPlan().toString()
    assert "Window" in plan and "Exchange" not in plan
    # Another session finds the rows again under a name of its own.
    incremental.declare_bucketed(spark, "keyed_again", path, merged.withColumn("batch_id", F.lit("")).schema, "play_session_id")
    assert same_rows(merged, incremental.read_bucketed(spark, "keyed_again", "play_session_id", "extracted_at"))


def test_profiles_replace_placeholders_in_any_order(spark, tmp_path, monkeypatch):
    profiles = spark.createDataFrame([(1, "a", None, None), (1, "a", None, None), (2, None, None, None), (None, "x", None, None)],
                                     "user_id long, ip_address string, social_media_handle string, email string")
    seen = spark.createDataFrame([(2,), (3,), (3,), (None,)], "user_id long")
    steps = {"profiles": {"profiles": profiles}, "sessions": {"seen_in": (seen,)}}
    for order in (["profiles", "sessions"], ["sessions", "profiles", "sessions", "profiles"]):
        path = str(tmp_path / "-".join(order))
        for step in order:
            with monkeypatch.context() as patched:  # each delivery first stops halfway
                patched.setattr(members, "write_parquet", lambda *args: 1 / 0)
                before = sorted(map(str, members.read_members(spark, path).collect()))
                if step in members._deliveries(spark, path):
                    members.deliver_members(spark, path, step, **steps[step])
                else:
                    with pytest.raises(ZeroDivisionError):
                        members.deliver_members(spark, path, step, **steps[step])
                assert sorted(map(str, members.read_members(spark, path).collect())) == before
            members.deliver_members(spark, path, step, **steps[step])
            if step == "sessions" and len(order) == 4:
                assert members.read_members(spark, path).where("inferred").count() in (1, 2)
        found = sorted((r.user_id, r.ip_address, r.inferred) for r in members.read_members(spark, path).collect())
        assert found == [(1, "a", False), (1, "a", False), (2, None, False), (3, None, True)]


def test_stream_stopped_between_write_and_commit(spark, small_root, tmp_path, monkeypatch):
    exports = str(tmp_path / "exports")
    load_raw(spark, small_root, "user_play_session").limit(300).repartition(3).write.parquet(exports)
    folders = [{k: str(tmp_path / run / k) for k in ("table", "quarantine", "checkpoint")} for run in ("stopped", "whole")]
    write, calls = streams.write_delta, []

    def write_then_stop(*args):
        write(*args)
        calls.append(args)
        if len(calls) == 2:
            raise RuntimeError("stopped after writing")

    monkeypatch.setattr(streams, "write_delta", write_then_stop)
    with pytest.raises(PySparkException):
        streams.ingest_sessions(spark, exports, *folders[0].values())
    for places in folders:
        streams.ingest_sessions(spark, exports, *places.values())
    for read, place in ((streams.current_sessions, "table"), (streams.quarantine, "quarantine")):
        assert same_rows(*(read(spark, places[place]) for places in folders))


def test_commands_fail_when_checks_fail(spark, small_root, tmp_path, capsys):
    assert command.main(["run", "dq_gate", "--source", small_root, "--output", str(tmp_path / "gate")]) == 1
    assert spark.read.parquet(str(tmp_path / "gate")).count() > 0
    assert command.main(["run", "channel_groups", "--source", small_root, "--output", str(tmp_path / "groups")]) == 0
    built = str(tmp_path / "warehouse")
    assert command.main(["build", "--source", small_root, "--output", built]) == 0
    assert command.main(["audit", built]) == 1
    assert "fk_fact_play_session_user" in capsys.readouterr().out
    insight = f"{built}/csv/insight_sessions_by_channel"
    read_published(spark, built, "insight_sessions_by_channel", "csv", warehouse.INSIGHT_SCHEMAS[
        "insight_sessions_by_channel"]).toDF("wrong", "names").coalesce(1).write.option("header", True).csv(f"{insight}-wrong")
    wrong = warehouse.REQUIRED_COLUMNS["insight_sessions_by_channel"]
    spark.read.option("header", True).csv(f"{insight}-wrong").write.mode("overwrite").option("header", True).csv(insight)
    row = warehouse.check_table_contracts(spark, built).where("table_name = 'insight_sessions_by_channel'").first()
    assert (row.missing_columns, row.passed) == (len(wrong), False)
