"""Revenue recognised in a calendar year, and plan activity over a year.

Rules for year Y (lo = Y-01-01 00:00:00, hi = Y-12-31 23:59:59, N = days in Y):

    overlap   = [max(start, lo), min(end, hi)]      NULL bound = unbounded
    days      = max(0, floor(overlap length / 24h))
    recurring = cost * days / N * (periods per year, 12 when NULL)   not one-time
    one-time  = cost when lo <= start <= hi, else 0
    row       = recurring + one-time, NULL as 0

Plan attributes come from the ten-row plan catalogue, broadcast behind a size
check; the period table is scanned once and only partial sums are shuffled.
Totals are summed as exact decimals (cost * days * periods) and divided by N
once, so they do not depend on partitioning.
"""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starkit.functions.temporal import whole_days_between
from starkit.operators.lookup import bounded_broadcast
from starkit.plans.lookups import plan_lookup
from starkit.sources import reference_sql as sql
from starkit.sources.reference_sql import with_typed
from starkit.sources.tables import load_typed

DEFAULT_YEAR = 2024
REVENUE_YEARS = (2022, 2023, 2024, 2025)
EXACT = "decimal(38,6)"


def year_bounds(year: int) -> tuple[Column, Column, int]:
    lo = F.make_timestamp_ntz(F.lit(year), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    hi = F.make_timestamp_ntz(F.lit(year), F.lit(12), F.lit(31), F.lit(23), F.lit(59), F.lit(59))
    return lo, hi, 366 if calendar.isleap(year) else 365


def overlap_columns(year: int) -> dict[str, Column]:
    lo, hi, _ = year_bounds(year)
    start = F.greatest(F.col("start_date"), lo)
    end = F.least(F.col("end_date"), hi)
    return {
        "overlap_start": start,
        "overlap_end": end,
        "overlap_days": F.greatest(F.lit(0), whole_days_between(start, end)).cast("bigint"),
    }


def priced_periods(user_plan: DataFrame, plans: DataFrame) -> DataFrame:
    """Plan periods with cost, periods_per_year, is_one_time and billing_type of their plan."""
    attrs = bounded_broadcast(plans.select(
        F.col("plan_id").alias("__plan"), "cost_amount", "periods_per_year", "is_one_time",
        "billing_type"))
    joined = user_plan.join(attrs, user_plan["plan_id"] == attrs["__plan"], "left").drop("__plan")
    return joined.withColumn("is_one_time", F.coalesce(F.col("is_one_time"), F.lit(False)))


def _periods(col: str = "periods_per_year") -> Column:
    return F.coalesce(F.col(col), F.lit(12.0))


def _days(year: int) -> Column:
    lo, hi, _ = year_bounds(year)
    return F.greatest(F.lit(0), whole_days_between(F.greatest(F.col("start_date"), lo),
                                                   F.least(F.col("end_date"), hi)))


def recurring_units(year: int) -> Column:
    """cost * days * periods as an exact decimal (divide by N for revenue); 0 for one-time."""
    units = (F.col("cost_amount").cast(EXACT) * _days(year).cast(EXACT) * _periods().cast(EXACT))
    return F.when(F.col("is_one_time"), F.lit(0).cast(EXACT)).otherwise(units)


def one_time_amount(year: int) -> Column:
    lo, hi, _ = year_bounds(year)
    starts_in_year = F.col("start_date").between(lo, hi)
    return F.when(F.col("is_one_time") & starts_in_year, F.col("cost_amount")).otherwise(F.lit(0)).cast(EXACT)


def row_revenue_columns(year: int) -> dict[str, Column]:
    _, _, days_in_year = year_bounds(year)
    recurring = (recurring_units(year).cast("double") / F.lit(float(days_in_year)))
    one_time = one_time_amount(year).cast("double")
    return {
        "recurring_revenue": recurring,
        "one_time_revenue": one_time,
        "row_revenue": F.coalesce(recurring, F.lit(0.0)) + F.coalesce(one_time, F.lit(0.0)),
    }


def revenue_sum(year: int) -> Column:
    """Exact yearly revenue of a group of period rows, as a double."""
    _, _, days_in_year = year_bounds(year)
    recurring = F.coalesce(F.sum(recurring_units(year)), F.lit(0).cast(EXACT))
    one_time = F.coalesce(F.sum(one_time_amount(year)), F.lit(0).cast(EXACT))
    return recurring.cast("double") / F.lit(float(days_in_year)) + one_time.cast("double")


def _inputs(spark: SparkSession, root: str) -> DataFrame:
    plans = plan_lookup(load_typed(spark, root, "plan_catalog"),
                        load_typed(spark, root, "plan_payment_frequency"))
    return priced_periods(load_typed(spark, root, "user_plan"), plans)


def plan_year_overlap(spark: SparkSession, root: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Each plan period clipped to the year, with its length in whole days."""
    periods = load_typed(spark, root, "user_plan")
    cols = overlap_columns(year)
    return periods.select("user_registration_id", "plan_id", "start_date", "end_date",
                          *[c.alias(n) for n, c in cols.items()])


def plan_row_revenue(spark: SparkSession, root: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Revenue terms of every plan period for the year."""
    rows = _inputs(spark, root)
    terms = row_revenue_columns(year)
    return rows.select("user_registration_id", "plan_id", "cost_amount", "periods_per_year",
                       "is_one_time", overlap_columns(year)["overlap_days"].alias("overlap_days"),
                       *[c.alias(n) for n, c in terms.items()])


def gross_revenue(spark: SparkSession, root: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """One row: year, gross_revenue."""
    return _inputs(spark, root).agg(
        F.lit(year).alias("year"), revenue_sum(year).alias("gross_revenue"))


def revenue_by_plan(spark: SparkSession, root: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """plan_id (NULL plans together), period_rows, revenue."""
    return _inputs(spark, root).groupBy("plan_id").agg(
        F.count(F.lit(1)).alias("period_rows"), revenue_sum(year).alias("revenue"))


def revenue_by_billing_type(spark: SparkSession, root: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """billing_type (NULL for NULL or unknown plans), period_rows, registrations, revenue."""
    return _inputs(spark, root).groupBy("billing_type").agg(
        F.count(F.lit(1)).alias("period_rows"),
        F.count_distinct("user_registration_id").alias("registrations"),
        revenue_sum(year).alias("revenue"))


def revenue_by_year(spark: SparkSession, root: str, years=REVENUE_YEARS) -> DataFrame:
    """recurring, one-time and gross revenue per year, from one scan and one aggregate."""
    aggs = []
    for year in years:
        _, _, days_in_year = year_bounds(year)
        recurring = (F.coalesce(F.sum(recurring_units(year)), F.lit(0).cast(EXACT)).cast("double")
                     / F.lit(float(days_in_year)))
        one_time = F.coalesce(F.sum(one_time_amount(year)), F.lit(0).cast(EXACT)).cast("double")
        aggs += [recurring.alias(f"r{year}"), one_time.alias(f"o{year}")]
    wide = _inputs(spark, root).agg(*aggs)
    stack = ", ".join(f"{y}, r{y}, o{y}" for y in years)
    long = wide.selectExpr(f"stack({len(years)}, {stack}) as (year, recurring_revenue, one_time_revenue)")
    return long.select(F.col("year").cast("int"), "recurring_revenue", "one_time_revenue",
                       (F.col("recurring_revenue") + F.col("one_time_revenue")).alias("gross_revenue"))


def active_plans_by_month(spark: SparkSession, root: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Plan periods and registrations active at 00:00 on the first of each month.

    Each period is expanded only into the (at most twelve) months it is active
    in, then counted per month; months with no activity still get a row.
    """
    periods = load_typed(spark, root, "user_plan")
    months = F.array(*[F.make_timestamp_ntz(F.lit(year), F.lit(m), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
                       for m in range(1, 13)])

    def active(m: Column) -> Column:
        after_start = F.col("start_date").isNull() | (F.col("start_date") <= m)
        before_end = F.col("end_date").isNull() | (F.col("end_date") > m)
        return after_start & before_end

    expanded = periods.select("user_registration_id",
                              F.explode(F.filter(months, active)).alias("month_start"))
    counts = expanded.groupBy("month_start").agg(
        F.count(F.lit(1)).alias("active_periods"),
        F.count_distinct("user_registration_id").alias("active_registrations"))
    calendar_months = periods.sparkSession.range(1, 13).select(
        F.make_timestamp_ntz(F.lit(year), F.col("id").cast("int"), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
        .alias("month_start"))
    # counts has one row per month of the year (at most twelve), so broadcasting it is bounded.
    return (calendar_months.join(F.broadcast(counts), "month_start", "left")
            .select("month_start",
                    F.coalesce(F.col("active_periods"), F.lit(0)).cast("bigint").alias("active_periods"),
                    F.coalesce(F.col("active_registrations"), F.lit(0)).cast("bigint")
                    .alias("active_registrations")))


def expiring_payment_methods(spark: SparkSession, root: str, day: dt.datetime = dt.datetime(2025, 1, 1)) -> DataFrame:
    """Recurring plan periods running on a day that outlast their payment method, by the month in which it expires.

    A method expires at its latest known date; those that expired before the day count too.  yearly_amount is
    what the periods bring in a year.  Repeated rows count once.
    """
    now = F.lit(day).cast("timestamp_ntz")
    running = ((F.col("start_date").isNull() | (F.col("start_date") <= now)) & (F.col("end_date").isNull() | (F.col("end_date") > now)))
    expiries = (load_typed(spark, root, "user_payment_detail").where("payment_detail_id IS NOT NULL")
                .groupBy("payment_detail_id").agg(F.max("payment_method_expiry").alias("expiry")))
    plans = bounded_broadcast(plan_lookup(load_typed(spark, root, "plan_catalog"), load_typed(spark, root, "plan_payment_frequency"))
                              .distinct().where("NOT is_one_time"))
    periods = load_typed(spark, root, "user_plan").distinct().where(running).join(plans, "plan_id").join(expiries, "payment_detail_id")
    yearly = F.coalesce("cost_amount", F.lit(0)).cast(EXACT) * _periods().cast("decimal(10,0)")
    return (periods.where("expiry < end_date OR end_date IS NULL AND expiry IS NOT NULL")
            .groupBy(F.to_date("expiry").alias("expiry_month"))
            .agg(F.count(F.lit(1)).alias("plan_periods"), F.count_distinct("user_registration_id").alias("registrations"),
                 F.sum(yearly).cast("double").alias("yearly_amount")))


def revenue_by_cohort(spark: SparkSession, root: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Revenue of the year by registration cohort: the month of each registration's
    earliest plan start.  Columns: cohort_month (NULL when no period has a start),
    registrations, revenue.  Periods without a registration are left out.

    One aggregate per registration carries both its first start and its exact
    revenue terms, so no join is needed and a registration with a huge history
    costs one row per partition.
    """
    _, _, days_in_year = year_bounds(year)
    periods = _inputs(spark, root).where(F.col("user_registration_id").isNotNull())
    per_registration = periods.groupBy("user_registration_id").agg(
        F.min("start_date").alias("first_start"),
        F.coalesce(F.sum(recurring_units(year)), F.lit(0).cast(EXACT)).alias("units"),
        F.coalesce(F.sum(one_time_amount(year)), F.lit(0).cast(EXACT)).alias("one_time"))
    cohorts = per_registration.groupBy(F.trunc(F.to_date("first_start"), "month").alias("cohort_month")).agg(
        F.count(F.lit(1)).alias("registrations"),
        (F.sum("units").cast("double") / F.lit(float(days_in_year)) + F.sum("one_time").cast("double"))
        .alias("revenue"))
    return cohorts


def plan_churn_by_month(spark: SparkSession, root: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Registrations whose plan history ends in each month of the year, by billing type.

    A registration has churned when every one of its periods has a start and an
    end (none is open-ended); it churns in the month of its latest end, under the
    billing type of the period ending last (ties broken by plan id).  Periods
    with a NULL registration are ignored.  Columns: month_start, billing_type,
    registrations.
    """
    plans = plan_lookup(load_typed(spark, root, "plan_catalog"),
                        load_typed(spark, root, "plan_payment_frequency"))
    periods = priced_periods(load_typed(spark, root, "user_plan"), plans).where(
        F.col("user_registration_id").isNotNull())
    last = F.max(F.struct(F.col("end_date"), F.col("plan_id"), F.col("billing_type")))
    per_registration = periods.groupBy("user_registration_id").agg(
        F.count_if(F.col("end_date").isNull() | F.col("start_date").isNull()).alias("open_periods"),
        last.alias("__last"))
    churned = per_registration.where((F.col("open_periods") == 0) & (F.year("__last.end_date") == year))
    return (churned.select(F.to_timestamp_ntz(F.trunc(F.to_date("__last.end_date"), "month")).alias("month_start"),
                           F.col("__last.billing_type").alias("billing_type"))
            .groupBy("month_start", "billing_type").agg(F.count(F.lit(1)).alias("registrations")))


def _days_in_year(year: int) -> int:
    return 366 if calendar.isleap(year) else 365


def _overlap_sql(year: int) -> tuple[str, str, str, int]:
    lo = f"TIMESTAMP '{year}-01-01 00:00:00'"
    hi = f"TIMESTAMP '{year}-12-31 23:59:59'"
    days = f"greatest(0, {sql.whole_days(f'greatest(start_date, {lo})', f'least(end_date, {hi})')})"
    return lo, hi, days, _days_in_year(year)


def _priced_sql(year: int, extra: str = "") -> str:
    lo, hi, days, n = _overlap_sql(year)
    return f"""SELECT {extra}u.user_registration_id, u.plan_id, p.cost_amount, p.periods_per_year,
        coalesce(p.is_one_time, false) AS is_one_time, {days} AS overlap_days,
        CASE WHEN coalesce(p.is_one_time, false) THEN 0.0
             ELSE CAST(p.cost_amount AS DOUBLE) * {days} / {n} * coalesce(p.periods_per_year, 12.0) END
            AS recurring_revenue,
        CASE WHEN coalesce(p.is_one_time, false) AND u.start_date BETWEEN {lo} AND {hi}
             THEN CAST(p.cost_amount AS DOUBLE) ELSE 0.0 END AS one_time_revenue,
        p.billing_type
        FROM user_plan_t u LEFT JOIN plan_lookup_t p ON u.plan_id = p.plan_id"""


_ROW = "coalesce(recurring_revenue, 0) + coalesce(one_time_revenue, 0)"

# Reference SQL (DuckDB over the raw tables) for the jobs above, default year.
PLAN_ROW_REVENUE_SQL = with_typed(f"""
SELECT * EXCLUDE (billing_type), {_ROW} AS row_revenue FROM ({_priced_sql(DEFAULT_YEAR)})""")

GROSS_REVENUE_SQL = with_typed(f"""
SELECT {DEFAULT_YEAR} AS year, coalesce(sum({_ROW}), 0) AS gross_revenue FROM ({_priced_sql(DEFAULT_YEAR)})""")

REVENUE_BY_PLAN_SQL = with_typed(f"""
SELECT plan_id, count(*) AS period_rows, sum({_ROW}) AS revenue
FROM ({_priced_sql(DEFAULT_YEAR)}) GROUP BY plan_id""")

REVENUE_BY_BILLING_TYPE_SQL = with_typed(f"""
SELECT billing_type, count(*) AS period_rows, count(DISTINCT user_registration_id) AS registrations,
    sum({_ROW}) AS revenue
FROM ({_priced_sql(DEFAULT_YEAR)}) GROUP BY billing_type""")

REVENUE_BY_YEAR_SQL = with_typed(" UNION ALL ".join(f"""
SELECT {y} AS year, coalesce(sum(coalesce(recurring_revenue, 0)), 0) AS recurring_revenue,
    coalesce(sum(one_time_revenue), 0) AS one_time_revenue, coalesce(sum({_ROW}), 0) AS gross_revenue
FROM ({_priced_sql(y)})""" for y in REVENUE_YEARS))

PLAN_YEAR_OVERLAP_SQL = with_typed(f"""
SELECT user_registration_id, plan_id, start_date, end_date,
    greatest(start_date, TIMESTAMP '{DEFAULT_YEAR}-01-01 00:00:00') AS overlap_start,
    least(end_date, TIMESTAMP '{DEFAULT_YEAR}-12-31 23:59:59') AS overlap_end,
    {_overlap_sql(DEFAULT_YEAR)[2]} AS overlap_days
FROM user_plan_t""")

ACTIVE_PLANS_BY_MONTH_SQL = with_typed(f"""
SELECT m.month_start,
    count(u.month_start) AS active_periods, count(DISTINCT u.user_registration_id) AS active_registrations
FROM (SELECT make_timestamp({DEFAULT_YEAR}, i, 1, 0, 0, 0) AS month_start FROM range(1, 13) r(i)) m
LEFT JOIN (SELECT user_registration_id, month_start
           FROM (SELECT user_registration_id, start_date, end_date,
                        unnest([make_timestamp({DEFAULT_YEAR}, i, 1, 0, 0, 0) for i in range(1, 13)]) AS month_start
                 FROM user_plan_t)
           WHERE (start_date IS NULL OR start_date <= month_start)
             AND (end_date IS NULL OR end_date > month_start)) u
  ON u.month_start = m.month_start
GROUP BY m.month_start""")

PLAN_CHURN_BY_MONTH_SQL = with_typed(f"""
WITH p AS (SELECT u.user_registration_id, u.start_date, u.end_date, u.plan_id, l.billing_type
           FROM user_plan_t u LEFT JOIN plan_lookup_t l ON u.plan_id = l.plan_id
           WHERE u.user_registration_id IS NOT NULL),
r AS (SELECT user_registration_id, count(*) FILTER (WHERE end_date IS NULL OR start_date IS NULL) AS open_periods,
             max(end_date) AS last_end,
             arg_max(billing_type, (end_date, plan_id)) AS billing_type FROM p GROUP BY 1)
SELECT CAST(date_trunc('month', last_end) AS TIMESTAMP) AS month_start, billing_type, count(*) AS registrations
FROM r WHERE open_periods = 0 AND year(last_end) = {DEFAULT_YEAR} GROUP BY 1, 2""")

REVENUE_BY_COHORT_SQL = with_typed(f"""
WITH p AS ({_priced_sql(DEFAULT_YEAR, extra="u.start_date, ")})
SELECT CAST(date_trunc('month', first_start) AS DATE) AS cohort_month, count(*) AS registrations,
       sum(revenue) AS revenue
FROM (SELECT user_registration_id, min(start_date) AS first_start, sum({_ROW}) AS revenue
      FROM p WHERE user_registration_id IS NOT NULL GROUP BY 1)
GROUP BY 1""")
