"""Snapshots of the source data read by a monthly run."""

from pyspark.sql import DataFrame, SparkSession

from reachmill.errors import SettingsError
from reachmill.jobs.extracts import land
from reachmill.operators.narrowing import Keys
from reachmill.operators.rows import create_small_dataframe
from reachmill.period import Month, MonthLike
from reachmill.plans.month import MonthPlan
from reachmill.settings import DEFAULTS, Settings
from reachmill.sources.schemas import SOURCE_SCHEMAS
from reachmill.sources.tables import SourceLike, Sources
from reachmill.sources.workspace import materialize, resolve_output_folder

_KEYED_TABLES = ("notification_temp", "notification_logs", "short_url_visits")


def source_snapshot(
    spark: SparkSession,
    source: SourceLike,
    month: MonthLike = None,
    out: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Copy the month's source data to ``<out>/<YYYY-MM>/sources`` and return row counts per table.

    A run that uses the snapshot as its source gives the same results, queries each database only
    once, and is reproducible after the live tables change. Messages, receipts and visits are
    filtered to those linked to the month's campaigns, and clustered by the lookup key that the
    reports use.
    """
    live_sources = Sources.of(spark, source)
    month = Month.parse(month)
    folder = f"{resolve_output_folder(spark, out)}/{month}/sources"
    if live_sources.folder == folder:
        raise SettingsError(f"{folder} cannot be replaced by a snapshot of itself")
    snapshot_plan = MonthPlan(spark, folder, month, settings)
    row_counts = []

    def copy_table(name: str, keys_df: DataFrame | None = None) -> DataFrame:
        source_df = (
            live_sources[name]
            if keys_df is None
            else live_sources.matching(name, Keys(materialize(keys_df)))
        )
        cluster_key = None if keys_df is None else keys_df.columns[0]
        saved_df, row_count = land(
            source_df, f"{folder}/{name}.parquet", key=cluster_key
        )
        row_counts.append((name, row_count))
        return saved_df

    for name in SOURCE_SCHEMAS:
        if name not in (*_KEYED_TABLES, "campaign_holdouts"):
            copy_table(name)
    messages_df = copy_table(
        "notification_temp", snapshot_plan.listed_transactions.select("transaction_id")
    )
    copy_table("notification_logs", messages_df.selectExpr("id AS temp_id"))
    copy_table(
        "short_url_visits",
        snapshot_plan.used_links.selectExpr("shorturl_id AS short_url_id"),
    )
    return create_small_dataframe(
        spark, row_counts, "source_table string, row_count bigint"
    )
