"""Quality checks, orphans and gates on small hand-made tables."""

import pytest

from starkit.operators.quality import DataQualityError, DateOrder, ForeignKey, NotNull, enforce, run_checks
from starkit.operators.relational import missing_keys, orphan_rows


def test_foreign_key_counts_distinct_keys_and_orphans_keep_rows(spark):
    child = spark.createDataFrame([(1,), (9,), (9,), (None,)], "k long")
    parent = spark.createDataFrame([(1,)], "k long")
    assert missing_keys(child, "k", parent, "k").count() == 1
    assert orphan_rows(child, parent, "k").count() == 3


def test_empty_tables_pass(spark):
    empty = spark.createDataFrame([], "k long, s timestamp_ntz, e timestamp_ntz")
    report = run_checks([NotNull("t", "k"), ForeignKey("t", "k", "p", "k"), DateOrder("t", "s", "e")],
                        {"t": empty, "p": empty})
    rows = report.collect()
    assert [r["status"] for r in rows] == ["PASS"] * 3
    assert [r["detail"] for r in rows] == ["null_count=0", "missing_keys_count=0", "violations=0"]


def test_planted_failures_and_gate(spark):
    t = spark.createDataFrame([(1, "2024-01-02", "2024-01-01"), (None, None, "2024-01-01")],
                              "k long, s string, e string")
    report = run_checks([NotNull("t", "k"), DateOrder("t", "s", "e"), NotNull("t", "missing")], {"t": t})
    rows = report.collect()
    assert [(r["check"], r["status"], r["detail"]) for r in rows] == [
        ("t: k not null", "FAIL", "null_count=1"), ("t: s <= e", "FAIL", "violations=1")]
    with pytest.raises(DataQualityError):
        enforce(report)


def test_fingerprint_is_a_multiset_comparison(spark):
    from starkit.operators.fingerprint import same_rows

    a = spark.createDataFrame([(1, "a"), (1, "a"), (None, "b"), (2, None)], "k long, v string")
    assert same_rows(a, a.repartition(3).orderBy("v"))
    assert not same_rows(a, a.distinct())
    swapped = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b"), (None, None)], "k long, v string")
    assert not same_rows(a, swapped)


def test_orphan_row_count_counts_rows_and_null_keys(spark):
    from starkit.operators.relational import orphan_row_count

    child = spark.createDataFrame([(1,), (9,), (9,), (None,), (None,)], "k long")
    parent = spark.createDataFrame([(1,), (None,)], "k long")
    assert orphan_row_count(child, parent, "k") == orphan_rows(child, parent, "k").count() == 4
