"""Erasing players, pseudonyms, and insights from tables without English descriptions."""

import hashlib
import hmac
from collections import Counter

import pytest
from pyspark.sql import functions as F

from starkit.plans import insights, privacy, warehouse
from starkit.sources.files import read_published
from starkit.sources.tables import typed_sources


@pytest.fixture(scope="module")
def built(spark, small_root, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("built") / "warehouse")
    warehouse.build_warehouse(spark, small_root, root)
    return root


def rows_of(spark, root, name):
    return Counter(map(tuple, read_published(spark, root, name).collect()))


def all_compressed(spark, root):
    return all(file.endswith(".csv.gz") for file in spark.read.text(f"{root}/csv/fact_play_session").inputFiles())


def test_erasure_by_brute_force_and_after_a_stop(spark, built, monkeypatch):
    old = {name: read_published(spark, built, name).collect() for name in warehouse.MODEL_TABLES}
    gone = {r.user_id for r in old["dim_user"] if r.user_id % 7 == 0}
    left = {**old, **{n: [r for r in old[n] if r.user_id not in gone] for n in ("dim_user", "fact_play_session", "dim_user_registration")}}
    lost = old["dim_user_registration"]
    for name, key, parent in (("fact_user_plan", "user_registration_id", "dim_user_registration"), ("fact_payment_detail", "payment_detail_id", "fact_user_plan")):
        orphans = {r[key] for r in lost if r not in left[parent]} - {r[key] for r in left[parent]} - {None}
        lost, left[name] = old[name], [r for r in old[name] if r[key] not in orphans]
    assert len(left["fact_payment_detail"]) < len(old["fact_payment_detail"])
    requests = spark.createDataFrame([(user,) for user in gone] + [(None,)], "user_id long")
    publish, calls = warehouse.publish, []

    def stop_after_three(df, root, name, formats):
        calls.append(name)
        if len(calls) > 3:
            raise RuntimeError("stopped")
        return publish(df, root, name, formats)

    with monkeypatch.context() as patched:
        patched.setattr(warehouse, "publish", stop_after_three)
        with pytest.raises(RuntimeError):
            privacy.erase_players(spark, built, requests, "one")
    report = {r.table_name: tuple(r)[1:] for r in privacy.erase_players(spark, built, requests, "one").collect()}
    for name in warehouse.MODEL_TABLES:
        assert rows_of(spark, built, name) == Counter(map(tuple, left[name]))
        assert report[name] == (len(old[name]), len(left[name]))
    assert len(report) == 12 and all_compressed(spark, built)
    assert all(a == b for _, a, b in privacy.erase_players(spark, built, requests, "later").collect())


def test_pseudonyms_are_keyed_and_hide_all_texts(spark, built, tmp_path):
    copy, key = str(tmp_path / "copy"), b"a key made up for this test"
    found = privacy.publish_without_personal_data(spark, built, copy, key).collect()
    want = Counter()
    for name, (record, columns) in privacy.PERSONAL_COLUMNS.items():
        for row in read_published(spark, built, name).collect():
            want.update((name, c, row[record], hmac.new(key, row[c].encode(), hashlib.sha256).hexdigest()) for c in columns if row[c] is not None)
    assert Counter(map(tuple, found)) == want and all_compressed(spark, copy)
    for name in warehouse.PUBLISHED_TABLES:
        hidden = privacy.PERSONAL_COLUMNS.get(name, (None, ()))[1]
        tables = [read_published(spark, root, name).drop(*hidden) for root in (built, copy)]
        assert tables[0].exceptAll(tables[1]).isEmpty() and tables[0].count() == tables[1].count()
    with pytest.raises(ValueError):
        privacy.pseudonym(F.lit("x"), b"short")


def test_insights_read_french_or_no_descriptions(spark, small_root):
    sources = typed_sources(spark, small_root)

    def found(*lacking):
        less = {name: sources[name].drop(*lacking) for name in ("channel_code", "plan_payment_frequency")}
        return {(r.insight, r.group_name): r.value for r in insights.insights_of({**sources, **less}).collect()}

    english, french, none = found(), found("english_description"), found("english_description", "french_description")
    assert {g: v for (i, g), v in english.items() if i == "sessions_by_channel"} == {
        r.channel_group: r.session_count for r in insights.sessions_by_channel(spark, small_root).collect()}
    totals = [sum(v for (i, _), v in some.items() if i == "sessions_by_channel") for some in (english, french, none)]
    assert len(set(totals)) == 1
    assert {g for i, g in none if i == "plan_adoption"} == {"Unknown"} and ("sessions_by_channel", None) in none
    assert ("plan_adoption", "One-time") in english and ("plan_adoption", "One-time") not in french
