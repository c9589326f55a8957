"""Consistency checks across independently maintained source tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reachmill.functions.codes import DELIVERY_STATUSES, STATUS_PRIORITY, translate
from reachmill.functions.text import NOT_FOUND, or_default
from reachmill.functions.times import to_local
from reachmill.operators.rows import drop_null_rows, union_by_name
from reachmill.operators.tiers import FALLBACK, PRIMARY
from reachmill.plans import audience
from reachmill.settings import DEFAULTS, Settings
from reachmill.sources.tables import SourceLike, Sources

# Maps each foreign key column to the parent key it references.
FOREIGN_KEYS = {
    "notification_logs.temp_id": "notification_temp.id",
    "notification_logs.uid": "user_data_index.uid",
    "short_url_visits.uid": "user_data_index.uid",
    "user_activities.user_data_id": "user_data_index.uid",
    "short_url_visits.short_url_id": "shortlink_short_urls.id",
    "shortlink_dictionaries.url_key": "shortlink_short_urls.url_key",
    "user_data_index.uid": "user_master.user_master_id",
}

_OTHER, _ABSENT = 0, -1


def store_reconciliation(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Count messages per day by their highest-priority status in the primary and fallback stores.

    An outage appears as consecutive days of ``absent``. Where ``fallback_better`` is true and the
    primary store has any receipt, the reports understate the delivery status.
    """
    logs = drop_null_rows(
        Sources.of(spark, source)["notification_logs"], "temp_id", "status"
    )
    priorities = {
        code: STATUS_PRIORITY[name] for code, name in DELIVERY_STATUSES.items()
    }
    status_names = {priority: name for name, priority in STATUS_PRIORITY.items()}
    status_names |= {_OTHER: "other", _ABSENT: "absent"}

    def max_priority_in(store: str) -> Column:
        return F.expr(f"max(IF(store = '{store}', priority, {_ABSENT})) AS in_{store}")

    return (
        logs.where(F.col("store").isin(PRIMARY, FALLBACK))
        .withColumn("priority", or_default(translate("status", priorities), _OTHER))
        .groupBy("temp_id")
        .agg(
            F.expr("to_date(min(logged_at)) AS log_date"),
            max_priority_in(PRIMARY),
            max_priority_in(FALLBACK),
        )
        .groupBy("log_date", "in_primary", "in_fallback")
        .agg(F.expr("count(*) AS messages"))
        .select(
            "log_date",
            translate("in_primary", status_names).alias("primary_status"),
            translate("in_fallback", status_names).alias("fallback_status"),
            "messages",
            F.expr("in_fallback > in_primary AS fallback_better"),
        )
    )


def load_delays(
    spark: SparkSession, source: SourceLike, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count each event table's rows by ingestion delay, in days from event date to load date.

    ``share_loaded`` is the cumulative share of rows loaded within that delay, which indicates how
    long a monthly run should wait. A negative delay suggests clock skew.
    """
    sources = Sources.of(spark, source)
    event_time_cols = {
        "notification_logs": F.col("logged_at"),
        "short_url_visits": to_local("visited_at", settings.utc_offset_minutes),
        "user_activities": F.col("occurred_at"),
    }
    delays = union_by_name(
        sources[table].select(
            F.lit(table).alias("source_table"),
            F.datediff("loaded_on", F.to_date(event_time)).alias("days_late"),
        )
        for table, event_time in event_time_cols.items()
    )
    running_total = "sum(count) OVER (PARTITION BY source_table ORDER BY days_late)"
    share_loaded = (
        f"{running_total} / sum(count) OVER (PARTITION BY source_table) AS share_loaded"
    )
    counts = (
        drop_null_rows(delays, "days_late").groupBy("source_table", "days_late").count()
    )
    return counts.selectExpr(
        "source_table", "days_late", "count AS row_count", share_loaded
    )


def broken_references(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Check referential integrity by counting null and orphaned rows for each foreign key."""
    sources = Sources.of(spark, source)

    def select_key(qualified_name: str) -> DataFrame:
        table, column = qualified_name.split(".")
        return sources[table].selectExpr(f"{column} AS value")

    return union_by_name(
        count_orphans(select_key(child), select_key(parent)).select(
            F.lit(child).alias("child"), "*"
        )
        for child, parent in FOREIGN_KEYS.items()
    )


def count_orphans(child_keys: DataFrame, parent_keys: DataFrame) -> DataFrame:
    """Return one row of total, null and orphan counts for two DataFrames keyed by ``value``.

    Both sides are reduced to one row per key before the join.
    """
    known_keys = parent_keys.distinct().withColumn("known", F.lit(True))
    joined = child_keys.groupBy("value").count().join(known_keys, "value", "left")
    is_orphan = "value IS NOT NULL AND known IS NULL"
    return joined.selectExpr(
        "coalesce(sum(count), 0) AS total_rows",
        "coalesce(sum(count) FILTER (WHERE value IS NULL), 0) AS null_rows",
        f"coalesce(sum(count) FILTER (WHERE {is_orphan}), 0) AS orphan_rows",
        f"count_if({is_orphan}) AS orphan_keys",
    )


def user_type_conflicts(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Count users by profile type and account type.

    The click-rate summary uses the account type, so mismatches affect which users are counted.
    """
    sources = Sources.of(spark, source)
    profiles = audience.load_profiles(sources, "user_type").fillna(NOT_FOUND)
    accounts = audience.account_types(
        sources["user_master"], sources["lookups"]
    ).fillna(NOT_FOUND)
    types_match = F.expr(
        f"profile_type = account_type AND profile_type != '{NOT_FOUND}'"
    )
    return (
        profiles.join(accounts, "uid", "full")
        .groupBy(
            or_default("user_type", "no profile").alias("profile_type"),
            or_default("usertype", "no account").alias("account_type"),
        )
        .agg(F.expr("count(*) AS users"))
        .withColumn("agrees", types_match)
    )
