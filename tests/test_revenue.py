"""Revenue rules on hand-made plan periods (cost 10.00, year 2024)."""

import datetime as dt
import math
from decimal import Decimal

from pyspark.sql import functions as F

from starkit.plans.revenue import overlap_columns, priced_periods, revenue_sum, row_revenue_columns

D = dt.datetime

# (description, start, end, overlap days, revenue)
CASES = [
    ("Monthly", D(2023, 6, 1), None, 365, 119.672131),
    ("Monthly", D(2024, 3, 1), D(2024, 3, 31), 30, 9.836066),
    ("Monthly", D(2024, 1, 1, 23), D(2024, 1, 2, 1), 0, 0.0),
    ("Monthly", D(2025, 1, 1), None, 0, 0.0),
    ("Annually", None, D(2024, 7, 2), 183, 5.0),
    (None, D(2024, 3, 1), D(2024, 3, 31), 30, 9.836066),
    ("One-time", D(2024, 12, 31, 23, 59, 59), None, 0, 10.0),
    ("One-time", D(2023, 12, 31), None, 365, 0.0),
    ("One-time", None, None, 365, 0.0),
]

PERIODS = {"Monthly": 12.0, "Annually": 1.0, "One-time": 0.0, None: None}


def frames(spark):
    periods = spark.createDataFrame(
        [(i, i, s, e) for i, (_, s, e, _, _) in enumerate(CASES)],
        "user_registration_id long, plan_id long, start_date timestamp_ntz, end_date timestamp_ntz")
    plans = spark.createDataFrame(
        [(i, Decimal("10.0000"), PERIODS[desc], desc == "One-time", "x") for i, (desc, *_rest) in enumerate(CASES)],
        "plan_id long, cost_amount decimal(18,4), periods_per_year double, is_one_time boolean, billing_type string")
    return priced_periods(periods, plans)


def test_row_terms(spark):
    rows = frames(spark)
    terms = row_revenue_columns(2024)
    got = rows.select("plan_id", overlap_columns(2024)["overlap_days"].alias("d"),
                      terms["row_revenue"].alias("r")).orderBy("plan_id").collect()
    for row, (_, _, _, days, revenue) in zip(got, CASES):
        assert row["d"] == days
        assert math.isclose(row["r"], revenue, abs_tol=1e-6)


def test_total_matches_sum_of_rows_and_ignores_partitioning(spark):
    rows = frames(spark)
    expected = sum(c[4] for c in CASES)
    for parts in (1, 3, 7):
        total = rows.repartition(parts).agg(revenue_sum(2024).alias("t")).first()["t"]
        assert math.isclose(total, expected, abs_tol=1e-5)


def test_overlap_days_within_year(spark):
    rows = frames(spark).select(overlap_columns(2024)["overlap_days"].alias("d"))
    assert rows.where((F.col("d") < 0) | (F.col("d") > 365)).count() == 0


def test_unknown_plan_earns_nothing(spark):
    periods = spark.createDataFrame([(1, 99, D(2024, 1, 1), None)],
                                    "user_registration_id long, plan_id long, start_date timestamp_ntz, "
                                    "end_date timestamp_ntz")
    plans = spark.createDataFrame([], "plan_id long, cost_amount decimal(18,4), periods_per_year double, "
                                      "is_one_time boolean, billing_type string")
    row = priced_periods(periods, plans).select(*[c.alias(n) for n, c in row_revenue_columns(2024).items()]).first()
    assert row["recurring_revenue"] is None and row["one_time_revenue"] == 0.0 and row["row_revenue"] == 0.0
