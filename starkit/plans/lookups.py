"""Classified code tables: channel groups and plan billing attributes.

Classification runs on the small code tables; facts are joined to the result
(after being pre-aggregated by code where the job allows it).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starkit.functions.rules import billing_type, channel_group, is_one_time, periods_per_year
from starkit.plans.model import build_dim_channel, build_dim_payment_frequency, build_dim_plan


def channel_group_lookup(channel_code: DataFrame) -> DataFrame:
    """Distinct channel rows with their group: channel_code, english_description, channel_group."""
    return (build_dim_channel(channel_code)
            .select("channel_code", "english_description",
                    channel_group(F.col("english_description")).alias("channel_group"))
            .distinct())


def frequency_lookup(plan_payment_frequency: DataFrame) -> DataFrame:
    """Distinct frequency rows with periods per year and the one-time flag."""
    return (build_dim_payment_frequency(plan_payment_frequency)
            .select("payment_frequency_code", "english_description",
                    periods_per_year(F.col("english_description")).alias("periods_per_year"))
            .distinct())


def plan_lookup(plan_catalog: DataFrame, plan_payment_frequency: DataFrame) -> DataFrame:
    """One row per plan (per matching frequency row): price and billing attributes.

    A plan whose code has no frequency row gets NULL descriptions, billing type
    'Unknown', NULL periods and is_one_time false.
    """
    dim_plan = build_dim_plan(plan_catalog, build_dim_payment_frequency(plan_payment_frequency))
    desc = F.col("english_description")
    return dim_plan.select(
        "plan_id", "payment_frequency_code", "cost_amount", "english_description",
        billing_type(desc).alias("billing_type"),
        periods_per_year(desc).alias("periods_per_year"),
        is_one_time(desc).alias("is_one_time"),
    )
