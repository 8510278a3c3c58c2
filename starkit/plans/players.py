"""Jobs that link players, their plans and their sessions over time."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starkit.functions.text import null_tokens
from starkit.operators.components import component_roots
from starkit.plans.activity import session_latest_versions
from starkit.session import run_folder
from starkit.sources.files import write_parquet
from starkit.sources.tables import load_raw, load_typed

RETURN_DAYS = 30
FORECAST_CUTOFF = dt.datetime(2024, 12, 1)


def session_active_plan(spark: SparkSession, root: str) -> DataFrame:
    """The plan that each player was on when each session started.

    Of the periods that cover the start, the one that began last counts, then the
    greatest plan id; a period without a start began before all others.
    """
    sessions = session_latest_versions(spark, root).select("play_session_id", "user_id", "start_datetime")
    owners = load_typed(spark, root, "user_registration").select("user_registration_id", F.col("user_id").alias("__player"))
    periods = (load_typed(spark, root, "user_plan").where("plan_id IS NOT NULL")
               .select("user_registration_id", "plan_id", "start_date", "end_date"))
    owned = periods.join(owners.dropna(), "user_registration_id").drop("user_registration_id").distinct()
    covers = ((F.col("user_id") == F.col("__player"))
              & (F.col("start_date").isNull() | (F.col("start_date") <= F.col("start_datetime")))
              & (F.col("end_date").isNull() | (F.col("end_date") > F.col("start_datetime"))))
    placed = F.col("user_id").isNotNull() & F.col("start_datetime").isNotNull()
    matched = sessions.where(placed).join(owned, covers, "left").groupBy(*sessions.columns).agg(
        F.max(F.struct("start_date", "plan_id")).alias("last"))
    found = matched.select(*sessions.columns, "last.plan_id", F.col("last.start_date").alias("plan_start_date"))
    return found.unionByName(sessions.where(~placed), allowMissingColumns=True)


def play_around_plan_start(spark: SparkSession, root: str, since: dt.datetime = dt.datetime(2023, 2, 1),
                           before: dt.datetime = dt.datetime(2024, 12, 1), hours: int = 720) -> DataFrame:
    """Sessions of players in the hours before and after their first plan starts, by that plan.

    The first plan is the period with the earliest start, then the smallest plan id.  Players count
    if it starts from ``since`` up to, but not at, ``before``, with or without sessions.
    """
    owners = load_typed(spark, root, "user_registration").select("user_registration_id", "user_id").dropna().distinct()
    periods = load_typed(spark, root, "user_plan").select("user_registration_id", "start_date", "plan_id").dropna()
    first = (periods.join(owners, "user_registration_id").groupBy("user_id")
             .agg(F.min(F.struct("start_date", "plan_id")).alias("first")).select("user_id", "first.*")
             .where((F.col("start_date") >= F.lit(since).cast("timestamp_ntz")) & (F.col("start_date") < F.lit(before).cast("timestamp_ntz"))))
    window = F.make_dt_interval(F.lit(0), F.lit(hours))
    start = F.col("start_datetime")
    sessions = session_latest_versions(spark, root).select("user_id", "start_datetime")
    played = (sessions.join(first, "user_id").where((start >= F.col("start_date") - window) & (start < F.col("start_date") + window))
              .groupBy("user_id").agg(F.count_if(start < F.col("start_date")).alias("earlier"),
                                      F.count_if(start >= F.col("start_date")).alias("later")))
    return first.join(played, "user_id", "left").groupBy("plan_id").agg(
        F.count(F.lit(1)).alias("players"),
        F.count_if(F.col("earlier") > 0).alias("players_before"), F.count_if(F.col("later") > 0).alias("players_after"),
        F.coalesce(F.sum("earlier"), F.lit(0)).alias("sessions_before"), F.coalesce(F.sum("later"), F.lit(0)).alias("sessions_after"))


def _stored_spans(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    """Columns of the latest version of each session that ends after it starts, typed once and stored.

    For jobs that read them several times; Spark would find and type the versions again each time.
    """
    spans = session_latest_versions(spark, root).where("end_datetime > start_datetime").select(*columns, "start_datetime", "end_datetime")
    return spark.read.schema(spans.schema).parquet(write_parquet(spans, run_folder(spark, "session-spans")))


def shared_account_play(spark: SparkSession, root: str) -> DataFrame:
    """Players with sessions that run at the same time: how many of them overlap, and for how long.

    A player's starts and ends are cut by calendar day, so that one with a huge history is worked on by many
    tasks.  A table with a row for each player and day carries over how many sessions run and how long two or
    more have run so far.  A session overlaps another if that time grows between its start and its end.
    """
    sessions = _stored_spans(spark, root, "user_id", "play_session_id").where("user_id IS NOT NULL")
    moments = F.array(*[F.struct(F.timestamp_diff("MICROSECOND", F.lit(dt.datetime(1970, 1, 1)).cast("timestamp_ntz"), F.col(name)).alias("at"),
                                 F.lit(change).alias("change")) for name, change in (("start_datetime", 1), ("end_datetime", -1))])
    events = (sessions.select("user_id", "play_session_id", F.inline(moments))
              .withColumn("day", F.floor(F.col("at") / 86_400_000_000)))
    days = events.groupBy("user_id", "day").agg(F.min("at").alias("first"), F.max("at").alias("last"), F.sum("change").alias("change"))
    # One row per player and day, so a player's window is bounded by the calendar.
    calendar = Window.partitionBy("user_id").orderBy("day")
    earlier = calendar.rowsBetween(Window.unboundedPreceding, -1)
    days = (days.withColumns({"running": F.coalesce(F.sum("change").over(earlier), F.lit(0)), "before": F.lag("last").over(calendar)})
            .select("user_id", "day", "running", F.when(F.col("running") > 1, F.col("first") - F.col("before")).otherwise(0).alias("gap")))
    in_day = Window.partitionBy("user_id", "day").orderBy("at")
    running = events.join(days, ["user_id", "day"]).withColumn("now", F.col("running") + F.sum("change").over(in_day))
    grown = running.withColumn("more", F.when(F.lag("now").over(in_day) > 1, F.col("at") - F.lag("at").over(in_day)).otherwise(0))
    shared = grown.select("user_id", "day", "play_session_id", "gap", "more", F.sum("more").over(in_day).alias("so_far"))
    totals = (shared.groupBy("user_id", "day").agg((F.sum("more") + F.max("gap")).alias("total"))
              .select("user_id", "day", "total", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("carried")))
    spans = (shared.join(totals, ["user_id", "day"]).withColumn("shared", F.col("carried") + F.col("gap") + F.col("so_far"))
             .groupBy("user_id", "play_session_id").agg((F.max("shared") > F.min("shared")).alias("overlaps")))
    counts = spans.where("overlaps").groupBy("user_id").agg(F.count(F.lit(1)).alias("overlapping_sessions"))
    seconds = totals.groupBy("user_id").agg((F.sum("total") / 1_000_000).alias("overlap_seconds"))
    return counts.join(seconds, "user_id")


def linked_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Groups of accounts that share e-mail addresses or payment methods, directly or through others.

    Every account is linked to the smallest one with the same address or method, so
    an address shared by many accounts gives one link for each, not one for each pair.
    """
    users, registrations = load_raw(spark, root, "game_user"), load_raw(spark, root, "user_registration")
    address = F.lower(null_tokens(F.trim("email")))
    emails = users.select("user_id", "email").unionByName(registrations.select("user_id", "email")).select(
        "user_id", F.concat(F.lit("e"), address).alias("shared"))
    methods = registrations.join(load_raw(spark, root, "user_plan"), "user_registration_id").select(
        "user_id", F.concat(F.lit("p"), F.col("payment_detail_id").cast("string")).alias("shared"))
    marks = emails.unionByName(methods).dropna().distinct()
    least = marks.groupBy("shared").agg(F.min("user_id").alias("b"))
    roots = component_roots(marks.join(least, "shared").select(F.col("user_id").alias("a"), "b"))
    sizes = roots.groupBy("root").agg((F.count(F.lit(1)) + 1).alias("accounts"))
    members = roots.join(sizes, "root").select(F.col("node").alias("user_id"), F.col("root").alias("group_id"), "accounts")
    return members.unionByName(sizes.select(F.col("root").alias("user_id"), F.col("root").alias("group_id"), "accounts"))


def peak_concurrent_sessions(spark: SparkSession, root: str) -> DataFrame:
    """The most sessions running at one moment of each day on which one starts, and the first such moment.

    Starts and ends are counted hour by hour; a row for each hour that has any carries over how many sessions
    run already.  A session gives two rows, however long it runs.
    """
    sessions = _stored_spans(spark, root)
    moment = "named_struct('at', {}, 'change', {}, 'starts', {})"
    midnight = "CAST(to_date(start_datetime) AS TIMESTAMP_NTZ)"  # sessions may run on from the day before
    events = sessions.select(F.expr(f"inline(array({moment.format('start_datetime', 1, 1)}, {moment.format('end_datetime', -1, 0)}, "
                                    f"{moment.format(midnight, 0, 0)}))"))
    hour = F.expr("at - make_dt_interval(0, 0, minute(at), extract(SECOND FROM at))")
    moments = events.groupBy(hour.alias("hour"), "at").agg(F.sum("change").alias("change"), F.sum("starts").alias("starts"))
    # As many rows as hours in the calendar at most.
    earlier = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = moments.groupBy("hour").agg(F.sum("change").alias("change")).select(
        "hour", F.coalesce(F.sum("change").over(earlier), F.lit(0)).alias("carried"))
    running = moments.join(hours, "hour").selectExpr(
        "hour", "at", "starts", "carried + sum(change) OVER (PARTITION BY hour ORDER BY at) AS running")
    best = running.groupBy(F.to_date("hour").alias("session_date")).agg(
        F.min(F.struct(-F.col("running"), "at")).alias("best"), F.sum("starts").alias("starts"))
    return best.where("starts > 0").select("session_date", (-F.col("best.col1")).alias("peak_sessions"),
                                           F.col("best.at").alias("peak_at"))


def _player_histories(sessions: DataFrame, cutoffs: dict[str, dt.datetime], returned: Column) -> DataFrame:
    """What is known of each player at each cutoff: sessions so far and lately, and days since the last.

    Columns end in the name of their cutoff; known_days is null for players without a session before it.
    Each session is reduced to one row first, so all cutoffs share one pass and one shuffle of the history.
    """
    start, by_session, by_player = F.col("start_datetime"), [], []
    for name, cutoff in cutoffs.items():
        now = F.lit(cutoff).cast("timestamp_ntz")
        days = F.when((start < now) & (F.col("extracted_at") < now), F.datediff(now, start))
        by_session += [F.min(days).alias(f"least_{name}"), F.max(days).alias(f"most_{name}")]
        least = F.when(F.col("play_session_id").isNotNull(), F.col(f"least_{name}"))
        by_player += [F.count(least).alias(f"past_sessions_{name}"),
                      *[F.count_if(least <= d).alias(f"last_{d}_{name}") for d in (RETURN_DAYS, 90)],
                      F.min(f"least_{name}").alias(f"idle_days_{name}"), F.max(f"most_{name}").alias(f"known_days_{name}")]
    return (sessions.groupBy("user_id", "play_session_id").agg(*by_session, F.max(returned).alias("returned"))
            .groupBy("user_id").agg(*by_player, F.coalesce(F.max("returned"), F.lit(False)).cast("double").alias("label")))


def player_return_forecast(spark: SparkSession, root: str, cutoff: dt.datetime = FORECAST_CUTOFF) -> DataFrame:
    """Each player's chance of playing again within 30 days after the cutoff.

    A logistic regression learns from the state 30 days before the cutoff who came
    back by the cutoff.  Rows exported later are not used.  If all or none came back,
    everybody gets that share.  The histories are stored, a row for each player, so
    learning and scoring do not read the sessions again.
    """
    now, before = F.lit(cutoff).cast("timestamp_ntz"), cutoff - dt.timedelta(days=RETURN_DAYS)
    sessions = load_typed(spark, root, "user_play_session").where((F.col("extracted_at") < now) & F.col("user_id").isNotNull())
    came_back = F.col("start_datetime").between(F.lit(before).cast("timestamp_ntz"), now)
    stored = write_parquet(_player_histories(sessions, {"before": before, "now": cutoff}, came_back), run_folder(spark, "player-histories"))
    histories = spark.read.parquet(stored)
    names = ["past_sessions", "last_30", "last_90", "idle_days", "known_days"]

    def known(at: str) -> DataFrame:
        logs = [F.log1p(F.greatest(f"{name}_{at}", F.lit(0))).alias(f"log_{name}") for name in names]
        return histories.where(F.col(f"known_days_{at}").isNotNull()).select(
            "user_id", F.col(f"past_sessions_{at}").alias("past_sessions"), "label", *logs)

    learned, players = known("before"), known("now")
    share = learned.agg(F.avg("label")).first()[0]
    if share is None or share in (0.0, 1.0):
        return players.select("user_id", "past_sessions", F.lit(0.5 if share is None else share).alias("return_probability"))
    features = VectorAssembler(inputCols=[f"log_{name}" for name in names], outputCol="features")
    model = LogisticRegression(regParam=0.001).fit(features.transform(learned).select("features", "label"))
    # The model's formula in columns, so that the result does not carry the fitted model to the tasks.
    margin = sum((F.col(f"log_{name}") * float(weight) for name, weight in zip(names, model.coefficients)), F.lit(float(model.intercept)))
    return players.select("user_id", "past_sessions", (1 / (1 + F.exp(-margin))).alias("return_probability"))
