"""Backfill the age report for a range of months."""

from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachmill.jobs.outputs import save_stage
from reachmill.operators.joins import join_skewed
from reachmill.operators.rows import union_by_name
from reachmill.period import Month, MonthLike
from reachmill.plans import audience, campaigns, reports, transactions
from reachmill.plans.month import MonthPlan
from reachmill.settings import DEFAULTS, Settings
from reachmill.sources.stage_store import StageStore
from reachmill.sources.tables import SourceLike, Sources
from reachmill.sources.workspace import materialize, resolve_output_folder


def backfill_months(
    spark: SparkSession,
    source: SourceLike,
    month: MonthLike = None,
    first_month: str | None = None,
    out: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Rebuild the monthly age reports from ``first_month`` (default: January) through ``month``.

    Each report matches the output of a standalone monthly run, but messages, receipts and visits
    are read once per year rather than once per month. Reports outside the range are unchanged.
    """
    end_month = Month.parse(month)
    start_month = (
        Month(end_month.year, 1) if first_month is None else Month.parse(first_month)
    )
    months = start_month.through(end_month)
    sources = Sources.of(spark, source)
    out = resolve_output_folder(spark, out)
    months_by_year = (list(group) for _, group in groupby(months, key=lambda m: m.year))
    all_reports = materialize(
        union_by_name(age_reports(sources, group, settings) for group in months_by_year)
    )
    for target_month in months:
        monthly_report = all_reports.where(
            F.col("report_date") == f"{target_month.start:%d-%m-%Y}"
        )
        save_stage(
            StageStore(spark, out, target_month), "age_report", monthly_report, settings
        )
    return all_reports


def age_reports(sources: Sources, months: list[Month], settings: Settings) -> DataFrame:
    """Build the age reports for several months of the same year in a single query plan.

    Each month has its own campaign window, which only affects the campaign a shared transaction
    is attributed to. A campaign is reported only in its send month, so once attribution is
    resolved per month, all months can share the large joins.
    """
    plan = MonthPlan(sources.spark, sources, months[-1], settings)
    target_exprs = [
        F.when(campaigns.is_in_reporting_window(m, settings), F.lit(m.start))
        for m in months
    ]
    eligible_campaigns = (
        campaigns.filter_traceable(plan.all_campaigns)
        .where(campaigns.is_finalised_this_year(plan.month))
        .withColumn("targets", F.array_compact(F.array(*target_exprs)))
        .where("size(targets) > 0")
    )
    if settings.strict_transaction_lists:
        transactions.require_well_formed(eligible_campaigns)

    campaign_txns = transactions.listed(eligible_campaigns, "targets").selectExpr(
        "campaign_id", "transaction_id", "explode(targets) AS target"
    )
    with_send_month = eligible_campaigns.withColumn(
        "target", F.expr("trunc(to_date(final_datetime), 'month')")
    )
    enriched_campaigns = campaigns.with_service_and_channel(
        with_send_month.where("array_contains(targets, target)"), sources["lookups"]
    )
    with_content_dates = reports.with_dated_content(
        enriched_campaigns.where(reports.is_report_channel(settings)),
        reports.get_item_dates(sources["content_items"], settings),
        settings,
    )
    report_campaigns = plan.scope(with_content_dates, "publication_date", "target")
    join_keys = ["campaign_id", "target"]
    attributed_txns = join_skewed(
        transactions.owners(campaign_txns, "target"),
        report_campaigns,
        join_keys,
        "left_semi",
    )
    exposure = plan.exposure_of(report_campaigns, attributed_txns)
    users = audience.load_profiles(sources, "speciality")
    return reports.age_report(report_campaigns, exposure, users, plan.hot_campaigns)
