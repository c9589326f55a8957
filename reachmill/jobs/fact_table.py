"""Publish and refresh the click fact table in ``<out>/click_fact``, partitioned by send month."""

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachmill.errors import OutputError
from reachmill.functions.times import month_text, within
from reachmill.operators.parallel import apply_partitioned_by_key
from reachmill.period import MonthLike
from reachmill.plans.month import MonthPlan
from reachmill.settings import DEFAULTS, Settings
from reachmill.sources.files import HadoopPath
from reachmill.sources.schemas import STAGE_SCHEMAS
from reachmill.sources.tables import SourceLike, Sources


def publish_click_fact(
    spark: SparkSession,
    source: SourceLike,
    out: str,
    month: MonthLike = None,
    as_of: date | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish the year-to-date click fact to ``<out>/click_fact``, partitioned by send month.

    The entire table is overwritten. If ``as_of`` is set, only receipts and visits loaded before
    that date are included.
    """
    sources = Sources.of(spark, source)
    plan = MonthPlan(
        spark, sources if as_of is None else sources.as_of(as_of), month, settings
    )
    send_month = month_text("final_datetime")
    writer = plan.click_fact.withColumn("send_month", send_month).write.mode(
        "overwrite"
    )
    writer.option("partitionOverwriteMode", "static").parquet(
        _path(out), partitionBy="send_month"
    )
    return read_click_fact(spark, out)


def refresh_click_fact_month(
    spark: SparkSession,
    source: SourceLike,
    out: str,
    month: MonthLike = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Rebuild one ``send_month`` partition of the fact table, leaving the others untouched.

    The new data is written to a staging directory and then swapped in, even if it is empty, so a
    failed refresh leaves the partition unchanged. The previous data is backed up under
    ``<out>/click_fact_refreshes``.
    """
    plan = MonthPlan(spark, source, month, settings)
    if not HadoopPath(spark, _path(out)).exists():
        raise OutputError(
            f"there is no published click fact at {_path(out)} to refresh"
        )
    month_campaigns = plan.window.where(within("final_datetime", *plan.month.bounds))
    month_fact = plan.fact_of(plan.owned_by(month_campaigns))
    refresh_path = f"{out}/click_fact_refreshes/{plan.month}-{uuid.uuid4().hex}"
    month_fact.write.parquet(f"{refresh_path}/new")
    swap_paths = (
        f"{refresh_path}/new",
        f"{_path(out)}/send_month={plan.month}",
        f"{refresh_path}/replaced",
    )
    _swap_published_table(*(HadoopPath(spark, path) for path in swap_paths))
    return read_click_fact(spark, out)


def read_click_fact(spark: SparkSession, out: str) -> DataFrame:
    schema = f"{STAGE_SCHEMAS['click_fact']}, send_month string"
    return spark.read.schema(schema).parquet(_path(out))


def totals_by_campaign(fact: DataFrame) -> DataFrame:
    """Compute control totals for the published fact table by send month and campaign.

    ``fact`` is scanned several times, so pass the materialized table.
    """
    campaign_keys = ["send_month", "campaign_id"]

    def aggregate_by_message(df: DataFrame) -> DataFrame:
        return df.groupBy(*campaign_keys, "temp_id").agg(
            F.expr("count(*) AS fact_rows"), F.expr("sum(user_clicked) AS clicked")
        )

    message_totals = apply_partitioned_by_key(
        aggregate_by_message, [fact], fact.select("temp_id"), fact.count()
    )
    return message_totals.groupBy(*campaign_keys).agg(
        F.expr("sum(fact_rows) AS fact_rows"),
        F.expr("count(temp_id) AS messages"),
        F.expr("sum(clicked) AS clicked"),
    )


def _swap_published_table(
    staging: HadoopPath, target: HadoopPath, backup: HadoopPath
) -> None:
    if target.exists():
        target.move_to(backup)
    try:
        staging.move_to(target)
    finally:
        if backup.exists() and not target.exists():
            backup.move_to(target)


def _path(out: str) -> str:
    return f"{out}/click_fact"
