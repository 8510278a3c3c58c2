"""Edge cases of the column rules."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from starkit.functions import (
    billing_type,
    channel_group,
    is_one_time,
    null_tokens,
    parse_expiry,
    parse_money,
    parse_timestamp,
    parse_whole_number,
    periods_per_year,
    seconds_between,
    snake_case,
)
from starkit.functions.temporal import MONTH_NAME_PATTERN, with_timestamps


def one_column(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_snake_case():
    assert snake_case(" Start Date/Time ") == "start_date_time"
    assert snake_case("a - _b") == "a_b"
    assert snake_case("UserID") == "userid"
    assert snake_case(snake_case("Play Session-ID")) == snake_case("Play Session-ID")


def test_null_tokens(spark):
    values = ["", "NA", "N/A", "null", "None", "#N/A", " NA", "unknown", "0.0.0.0", None]
    assert one_column(spark, values, null_tokens) == [None] * 6 + [" NA", "unknown", "0.0.0.0", None]


def test_timestamps(spark):
    values = ["2024-3-2", "03/02/2024", "2-MAR-2024", "02-Mar-2024", "2024-02-30", "3/2/24",
              "2024-03-02T00:00:00.000-06:00", "9999-01-01T00:00:00.000+00:00", "03/02/2024 14:23",
              "2024-03-02 14:23:11.123456789", "0000-00-00 00:00:00", "N/A", "31/12/2024", None]
    got = one_column(spark, values, parse_timestamp)
    d = dt.datetime(2024, 3, 2)
    assert got == [d, d, d, d, None, None, d, None, dt.datetime(2024, 3, 2, 14, 23),
                   dt.datetime(2024, 3, 2, 14, 23, 11, 123456), None, None, None, None]


def test_staged_parse_matches_single_expression(spark):
    values = ["2024-3-2 1:2:3", "7/4/2023 10:00", "2024-03-02T14:23Z", "12/26", "x", None, "2024-02-29"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    staged = with_timestamps(df, {"t": F.col("v"), "e": F.col("v")}, frozenset({"e"}))
    single = df.select("v", parse_timestamp(F.col("v")).alias("t"), parse_expiry(F.col("v")).alias("e"))
    assert sorted(staged.collect(), key=str) == sorted(single.collect(), key=str)


def test_filters_hold_the_date_rule_once_for_each_use(spark):
    texts = spark.range(3).selectExpr("CAST(id AS STRING) AS a", "CAST(id + 1 AS STRING) AS b")
    found = with_timestamps(texts, {"a": F.col("a"), "b": F.col("b")}).where("a < b")
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    # Two columns, each tested for null, compared and returned.
    assert 2 <= plan.count(MONTH_NAME_PATTERN) <= 6


def test_timestamps_as_spark_writes_them_skip_the_rules(spark):
    stamps = [dt.datetime(2024, 3, 2), dt.datetime(2024, 3, 2, 14, 23, 11), dt.datetime(2024, 3, 2, 14, 23, 11, 120000)]
    near = ["2024-03-02 14:23:11Z", "+2024-03-02 14:23:11", "2024-03-02 14:23:11.", "2024-03", "14:23:11", "+12024-03-02 14:23:11"]
    assert one_column(spark, [str(s).rstrip("0") if s.microsecond else str(s) for s in stamps] + near, parse_timestamp) == stamps + [None] * len(near)
    plan = spark.range(1).select(parse_timestamp(F.col("id").cast("string")).alias("t"))._jdf.queryExecution().optimizedPlan().toString()
    assert "CASE WHEN" in plan.split("transform(")[0]


def test_years_at_the_ends_of_the_range(spark):
    values = ["1677-12-31 23:59:59.999999", "1678-01-01", "2261-12-31 23:59:59.999999", "2262-01-01"]
    assert one_column(spark, values, parse_timestamp) == [
        None, dt.datetime(1678, 1, 1), dt.datetime(2261, 12, 31, 23, 59, 59, 999999), None]


def test_expiry(spark):
    values = ["12/26", "10/98", "3/27", "00/25", "13/27", "07/2031", "N/A", "2024-03-02"]
    got = one_column(spark, values, parse_expiry)
    assert got == [dt.datetime(2026, 12, 1), dt.datetime(1998, 10, 1), dt.datetime(2027, 3, 1), None, None,
                   dt.datetime(2031, 7, 1), None, dt.datetime(2024, 3, 2)]


def test_whole_numbers(spark):
    values = [" 7 ", "3.0", "1e3", "9007199254740993", "3.5", "x", "-", "NaN", "", "-5", "18e1",
              "9223372036854775807", "9223372036854775808"]
    got = one_column(spark, values, parse_whole_number)
    assert got == [7, 3, 1000, 9007199254740993, None, None, None, None, None, -5, 180,
                   9223372036854775807, None]


def test_money(spark):
    values = ["$1,234.50", "(5.00)", "1,99", "free", "1.2.3", "$0.99", "4.99 USD", " 0.25 ", None]
    got = one_column(spark, values, parse_money)
    assert got == [Decimal("1234.5"), Decimal("5"), Decimal("199"), None, None, Decimal("0.99"),
                   Decimal("4.99"), Decimal("0.25"), None]


def test_duration(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 1, 1, 0, 0, 1, 500000), dt.datetime(2024, 1, 1)), (None, dt.datetime(2024, 1, 1))],
        "s timestamp_ntz, e timestamp_ntz")
    assert [r[0] for r in df.select(seconds_between(F.col("s"), F.col("e"))).collect()] == [-1.5, None]


def test_classifiers(spark):
    channels = ["Web application", "Kiosk", "Browser", "Navigateur", None]
    assert one_column(spark, channels, channel_group) == ["Mobile App", "Mobile App", "Online", "Other", "Unknown"]
    bills = ["One time", "Single", "Une fois", None, "ONE-TIME purchase", "Onetime"]
    assert one_column(spark, bills, billing_type) == ["One-time", "One-time", "Subscription", "Unknown",
                                                      "One-time", "One-time"]
    assert one_column(spark, [None, "x"], is_one_time) == [False, False]
    periods = ["Bi-weekly", "Semi-annual", "Per day", "Daily", "Onetime", None, "Quarterly", "Every month"]
    assert one_column(spark, periods, periods_per_year) == [52.0, 1.0, 365.0, 12.0, 0.0, None, 12.0, 12.0]


def test_month_names_in_any_case(spark):
    names = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]
    values = [f"02-{shape(name)}-2024" for name in names for shape in (str.lower, str.upper, str.title)]
    got = one_column(spark, values, parse_timestamp)
    assert got == [dt.datetime(2024, 1 + i // 3, 2) for i in range(36)]


def test_whole_numbers_are_decided_on_the_text(spark):
    values = {"1.0000000000000000001": None, "1e-19": None, "0e-19": 0, "120e-1": 12, "125e-1": None, "1.5e1": 15,
              "-9223372036854775808": -(2**63), "9223372036854775807.000": 2**63 - 1, "9223372036854775808": None,
              "1e18": 10**18, "1e19": None, "0e999999999": 0, ".": None, "+.0": 0, "5.": 5, "0.5e1": 5, "1e": None, "0x1": None}
    assert one_column(spark, list(values), parse_whole_number) == list(values.values())


def test_headers():
    examples = {" Start Date/Time ": "start_date_time", "a - _b": "a_b", "UserID": "userid", "a__b.c": "a_b.c", "x_1": "x_1"}
    assert {raw: snake_case(raw) for raw in examples} == examples
