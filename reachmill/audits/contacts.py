"""Audits for frequency cap breaches and per-channel recipient suppression."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachmill.operators.joins import join_skewed
from reachmill.operators.ordered import trailing_sum
from reachmill.operators.rows import drop_null_rows
from reachmill.plans.messages import aggregate_attempts
from reachmill.sources.parquet_files import replace_table
from reachmill.sources.tables import SourceLike, Sources
from reachmill.sources.workspace import materialize, resolve_output_folder


def contact_cap_breaches(
    spark: SparkSession, source: SourceLike, cap: int = 3, days: int = 7
) -> DataFrame:
    """Find users who were sent more than ``cap`` messages in any rolling window of ``days`` days.

    Messages are counted across all channels. Each message over the cap counts as one breach.
    """
    logs = drop_null_rows(
        Sources.of(spark, source)["notification_logs"], "temp_id", "logged_at"
    )
    contacts = materialize(
        logs.where("uid != 0")
        .groupBy("uid", "temp_id")
        .agg(F.expr("min(logged_at) AS contacted_at"))
        .groupBy("uid", "contacted_at")
        .agg(F.expr("count(*) AS contacts"))
    )
    rolling_counts = trailing_sum(
        contacts, "uid", "contacted_at", "contacts", timedelta(days=days)
    )
    user_stats = rolling_counts.groupBy("uid").agg(
        F.expr("sum(contacts) AS contacts"),
        F.expr(f"sum(contacts) FILTER (WHERE in_span > {cap}) AS breaches"),
        F.expr("max(in_span) AS peak_load"),
        F.expr(f"min(contacted_at) FILTER (WHERE in_span > {cap}) AS first_breach_at"),
    )
    return user_stats.where("breaches > 0")


def unreachable_recipients(
    spark: SparkSession, source: SourceLike, out: str | None = None, min_streak: int = 3
) -> DataFrame:
    """Find users whose last ``min_streak`` messages on a channel all failed.

    The result overwrites ``<out>/suppression_list``.
    """
    streaks = compute_failure_streaks(
        aggregate_attempts(Sources.of(spark, source)["notification_logs"])
    )
    suppression_list = streaks.where(F.col("streak") >= min_streak)
    return replace_table(
        suppression_list, f"{resolve_output_folder(spark, out)}/suppression_list"
    )


def compute_failure_streaks(attempts: DataFrame) -> DataFrame:
    """Count failed attempts since the last success per user and channel, without sorting."""
    key_cols = ["uid", "channel"]
    last_success = attempts.groupBy(*key_cols).agg(
        F.expr("max(struct(attempted_at, temp_id)) FILTER (WHERE NOT failed) AS good")
    )
    return (
        join_skewed(attempts.where("failed"), last_success, key_cols)
        .where("good IS NULL OR struct(attempted_at, temp_id) > good")
        .groupBy(*key_cols)
        .agg(
            F.expr("count(*) AS streak"),
            F.expr("min(attempted_at) AS failing_since"),
            F.expr("max(good.attempted_at) AS last_ok_at"),
        )
    )
