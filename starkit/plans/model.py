"""The warehouse model: six dimensions and three facts built from typed sources.

Builders take typed source DataFrames and return DataFrames; they do not read
or write.  Keys are natural keys, and every run rebuilds from the extracts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starkit.functions.temporal import seconds_between
from starkit.operators.lookup import bounded_broadcast
from starkit.operators.relational import pad_missing_columns, union_keys
from starkit.sources.tables import load_typed

PROFILE_COLUMNS = ("user_id", "ip_address", "social_media_handle", "email")
REGISTRATION_COLUMNS = ("user_registration_id", "user_id", "username", "email", "first_name", "last_name")
CODE_COLUMNS = ("english_description", "french_description")
SESSION_FACT_COLUMNS = ("play_session_id", "user_id", "start_datetime", "end_datetime",
                        "channel_code", "status_code", "total_score")
PLAN_FACT_COLUMNS = ("user_registration_id", "payment_detail_id", "plan_id", "start_date", "end_date")
PAYMENT_FACT_COLUMNS = ("payment_detail_id", "payment_method_code", "payment_method_value",
                        "payment_method_expiry")

# Types of the model columns, used to pad a column that an extract does not carry.
COLUMN_TYPES = {
    "user_id": "bigint", "ip_address": "string", "social_media_handle": "string", "email": "string",
    "user_registration_id": "bigint", "username": "string", "first_name": "string", "last_name": "string",
    "payment_frequency_code": "string", "english_description": "string", "french_description": "string",
    "plan_id": "bigint", "cost_amount": "decimal(18,4)", "channel_code": "string", "status_code": "string",
    "play_session_id": "bigint", "start_datetime": "timestamp_ntz", "end_datetime": "timestamp_ntz",
    "total_score": "bigint", "payment_detail_id": "bigint", "start_date": "timestamp_ntz",
    "end_date": "timestamp_ntz", "payment_method_code": "string", "payment_method_value": "string",
    "payment_method_expiry": "timestamp_ntz",
}


def conform(df: DataFrame, columns) -> DataFrame:
    """``columns`` in order: existing ones as they are, absent ones as typed NULLs."""
    return pad_missing_columns(df, {c: COLUMN_TYPES[c] for c in columns}).select(*columns)


MODEL_TABLES = ("dim_user", "dim_user_registration", "dim_payment_frequency", "dim_plan",
                "dim_channel", "dim_status", "fact_play_session", "fact_user_plan",
                "fact_payment_detail")


def build_dim_user(game_user: DataFrame, user_registration: DataFrame,
                   user_play_session: DataFrame) -> DataFrame:
    """Every user id seen in profiles, registrations or sessions, with its profile
    rows where they exist (a repeated or conflicting profile keeps all its rows)."""
    ids = union_keys([game_user, user_registration, user_play_session], "user_id")
    profiles = conform(game_user, PROFILE_COLUMNS).where(F.col("user_id").isNotNull())
    return ids.join(profiles, "user_id", "left").select(*PROFILE_COLUMNS)


def build_dim_user_registration(user_registration: DataFrame) -> DataFrame:
    return conform(user_registration, REGISTRATION_COLUMNS).distinct()


def build_dim_payment_frequency(plan_payment_frequency: DataFrame) -> DataFrame:
    return conform(plan_payment_frequency, ("payment_frequency_code", *CODE_COLUMNS)).distinct()


def build_dim_plan(plan_catalog: DataFrame, dim_payment_frequency: DataFrame) -> DataFrame:
    """Each plan with its price and its frequency's descriptions; a NULL code
    matches the frequency row whose code is NULL."""
    freq = bounded_broadcast(dim_payment_frequency.withColumnRenamed("payment_frequency_code", "__code"))
    plans = plan_catalog.select("plan_id", "payment_frequency_code", "cost_amount")
    joined = plans.join(freq, plans["payment_frequency_code"].eqNullSafe(freq["__code"]), "left")
    return joined.select("plan_id", "payment_frequency_code", "cost_amount", *CODE_COLUMNS)


def build_dim_channel(channel_code: DataFrame) -> DataFrame:
    return conform(channel_code, ("channel_code", *CODE_COLUMNS)).distinct()


def build_dim_status(status_code: DataFrame) -> DataFrame:
    return conform(status_code, ("status_code", *CODE_COLUMNS)).distinct()


def session_fact_columns(sessions: DataFrame, keep_extracted_at: bool = False):
    cols = [F.col(c) if c in sessions.columns else F.lit(None).cast(COLUMN_TYPES[c]).alias(c)
            for c in SESSION_FACT_COLUMNS]
    cols.append(seconds_between(F.col("start_datetime"), F.col("end_datetime")).alias("duration_seconds"))
    if keep_extracted_at:
        cols.append(F.col("extracted_at"))
    return cols


def build_fact_play_session(user_play_session: DataFrame) -> DataFrame:
    """Every raw session row typed, with its duration in seconds."""
    return user_play_session.select(*session_fact_columns(user_play_session))


def build_fact_user_plan(user_plan: DataFrame) -> DataFrame:
    return conform(user_plan, PLAN_FACT_COLUMNS)


def build_fact_payment_detail(user_payment_detail: DataFrame) -> DataFrame:
    return conform(user_payment_detail, PAYMENT_FACT_COLUMNS)


def build_model(sources: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The model tables that the given typed sources suffice for; all nine from all nine (lazy)."""
    builders = {
        "dim_user": build_dim_user,
        "dim_user_registration": build_dim_user_registration,
        "dim_payment_frequency": build_dim_payment_frequency,
        "dim_plan": lambda plans, frequencies: build_dim_plan(plans, build_dim_payment_frequency(frequencies)),
        "dim_channel": build_dim_channel,
        "dim_status": build_dim_status,
        "fact_play_session": build_fact_play_session,
        "fact_user_plan": build_fact_user_plan,
        "fact_payment_detail": build_fact_payment_detail,
    }
    return {name: builders[name](*(sources[source] for source in inputs)) for name, inputs in MODEL_INPUTS.items()
            if all(source in sources for source in inputs)}


# Which sources each model table reads, so a single table reads only what it needs.
MODEL_INPUTS = {
    "dim_user": ("game_user", "user_registration", "user_play_session"),
    "dim_user_registration": ("user_registration",),
    "dim_payment_frequency": ("plan_payment_frequency",),
    "dim_plan": ("plan_catalog", "plan_payment_frequency"),
    "dim_channel": ("channel_code",),
    "dim_status": ("status_code",),
    "fact_play_session": ("user_play_session",),
    "fact_user_plan": ("user_plan",),
    "fact_payment_detail": ("user_payment_detail",),
}


def model_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Build one model table from the extracts under ``root`` (lazy, no write)."""
    return build_model({source: load_typed(spark, root, source) for source in MODEL_INPUTS[name]})[name]
