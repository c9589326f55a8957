"""Active user counts, cohort retention and per-user engagement metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachmill.functions.times import midnight, month_start
from reachmill.operators.rows import drop_null_rows
from reachmill.period import MonthLike
from reachmill.plans.month import MonthPlan
from reachmill.settings import DEFAULTS, Settings
from reachmill.sources.tables import SourceLike, Sources


def get_signed_in_views(activities: DataFrame) -> DataFrame:
    """Return timestamped views of any page by signed-in users, with the user ID as ``uid``."""
    views = drop_null_rows(activities, "occurred_at").where("user_data_id != 0")
    return views.withColumnRenamed("user_data_id", "uid")


def reader_retention(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Compute monthly retention for cohorts defined by each user's first active month."""
    views = get_signed_in_views(Sources.of(spark, source)["user_activities"])
    # Both windows have one row per month per partition, regardless of user activity or cohort size.
    user_months = views.select(
        "uid", month_start("occurred_at").alias("month")
    ).distinct()
    months_later = F.expr(
        "CAST(months_between(month, cohort_month) AS int) AS months_later"
    )
    return (
        user_months.withColumn(
            "cohort_month", F.expr("min(month) OVER (PARTITION BY uid)")
        )
        .groupBy("cohort_month", months_later)
        .agg(F.expr("count(*) AS active_users"))
        .withColumn(
            "cohort_size", F.expr("max(active_users) OVER (PARTITION BY cohort_month)")
        )
        .selectExpr(
            *("cohort_month", "months_later", "cohort_size", "active_users"),
            "active_users / cohort_size AS retention",
        )
    )


def rolling_active_readers(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Compute exact rolling 1-, 7- and 30-day distinct user counts per activity type and day.

    Each active day starts an interval that lasts until the user's next active day, capped at
    30 days, so a user is counted at most once per date. Intervals are aggregated before they
    are exploded into dates, which costs one distinct count instead of thirty.
    """
    type_col = "activity_service_type_id"
    views = drop_null_rows(
        get_signed_in_views(Sources.of(spark, source)["user_activities"]), type_col
    )
    next_active_day = f"lead(day) OVER (PARTITION BY {type_col}, uid ORDER BY day)"
    intervals = (
        views.select(type_col, "uid", F.to_date("occurred_at").alias("day"))
        .distinct()
        .withColumn("days", F.expr(f"least(datediff({next_active_day}, day), 30)"))
        .groupBy(type_col, "day", "days")
        .agg(F.expr("count(*) AS users"))
    )
    return (
        intervals.withColumn("ago", F.expr("explode(sequence(0, days - 1))"))
        .groupBy(type_col, F.expr("day + ago AS activity_date"))
        .agg(
            *(F.expr(f"sum(IF(ago < {n}, users, 0)) AS users_{n}d") for n in (1, 7, 30))
        )
        .where("users_1d > 0")
        .withColumn("stickiness", F.expr("users_1d / users_30d"))
    )


def user_engagement_profile(
    spark: SparkSession,
    source: SourceLike,
    month: MonthLike = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Summarise messages, clicks, best channel and activity per profiled user up to month end."""
    plan = MonthPlan(spark, source, month, settings)
    views = get_signed_in_views(plan.sources["user_activities"])
    views_to_date = views.where(F.col("occurred_at") < midnight(plan.month.end))
    return compute_user_engagement(plan.audience, plan.message_outcomes, views_to_date)


def compute_user_engagement(
    users: DataFrame, outcomes: DataFrame, views: DataFrame
) -> DataFrame:
    """Return one row of metrics per user, aggregating outcomes and views before the joins."""
    best_channel = (
        "min_by(channel_name, struct(-clicks, channel_name)) FILTER (WHERE clicks > 0)"
    )
    message_stats = (
        outcomes.groupBy("uid", "channel_name")
        .agg(F.expr("count(*) AS sent"), F.expr("sum(clicked) AS clicks"))
        .groupBy("uid")
        .agg(
            F.expr("sum(sent) AS messages"),
            F.expr("sum(clicks) AS clicked"),
            F.expr(f"{best_channel} AS best_channel"),
        )
    )
    activity_stats = views.groupBy("uid").agg(
        F.expr("count(DISTINCT to_date(occurred_at)) AS active_days"),
        F.expr("max(occurred_at) AS last_active_at"),
    )
    return (
        users.select("uid", "speciality", "usertype")
        .join(message_stats, "uid", "left")
        .join(activity_stats, "uid", "left")
        .fillna(0, ["messages", "clicked", "active_days"])
    )
