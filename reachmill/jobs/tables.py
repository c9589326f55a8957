"""Jobs that build a single table of the monthly pipeline directly from the sources.

The jobs that take ``out`` are stages of the monthly run. Each overwrites its table, and its
report if it has one, under ``<out>/<YYYY-MM>``, logs its row count and returns the saved rows.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from reachmill.content_types import PODCAST, ContentType
from reachmill.jobs.outputs import save_stage
from reachmill.period import MonthLike
from reachmill.plans import campaigns, content, transactions
from reachmill.plans.audience import load_audience
from reachmill.plans.month import MonthPlan
from reachmill.settings import DEFAULTS, Settings
from reachmill.sources.stage_store import StageStore
from reachmill.sources.tables import SourceLike, Sources


def campaign_base(
    spark: SparkSession,
    source: SourceLike,
    month: MonthLike = None,
    out: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build the year-to-date campaign table with names, template and effective send time."""
    return _build_and_save_stage(
        "campaign_base", MonthPlan(spark, source, month, settings), out
    )


def campaign_links(
    spark: SparkSession,
    source: SourceLike,
    month: MonthLike = None,
    out: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Join campaigns to short links on UTM source, excluding test links."""
    return _build_and_save_stage(
        "campaign_links", MonthPlan(spark, source, month, settings), out
    )


def resolve_messages(
    spark: SparkSession,
    source: SourceLike,
    month: MonthLike = None,
    out: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """The messages of every listed transaction, from the primary store or else the fallback."""
    return _build_and_save_stage(
        "resolve_messages", MonthPlan(spark, source, month, settings), out
    )


def delivery_log(
    spark: SparkSession,
    source: SourceLike,
    month: MonthLike = None,
    out: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Select all complete delivery receipts for the campaigns' messages and decode their status."""
    return _build_and_save_stage(
        "delivery_log", MonthPlan(spark, source, month, settings), out
    )


def content_catalog(
    spark: SparkSession,
    source: SourceLike,
    month: MonthLike = None,
    out: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build the content catalog with category, specialities, tags and all-time reach and popularity.

    The month only determines the output path.
    """
    return _build_and_save_stage(
        "content_catalog", MonthPlan(spark, source, month, settings), out
    )


def user_profiles(
    spark: SparkSession,
    source: SourceLike,
    month: MonthLike = None,
    out: str | None = None,
) -> DataFrame:
    """Build the user profiles with their eight lookups resolved and CRM status decoded."""
    return _build_and_save_stage("user_profiles", MonthPlan(spark, source, month), out)


def last_clicks(
    spark: SparkSession,
    source: SourceLike,
    month: MonthLike = None,
    out: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Find the local date and time of each user's latest click on each campaign link."""
    return _build_and_save_stage(
        "last_clicks", MonthPlan(spark, source, month, settings), out
    )


def message_keys(
    spark: SparkSession,
    source: SourceLike,
    month: MonthLike = None,
    out: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Deduplicate messages within each transaction, keeping the lowest campaign id that lists it."""
    return _build_and_save_stage(
        "message_keys", MonthPlan(spark, source, month, settings), out
    )


def best_delivery(
    spark: SparkSession,
    source: SourceLike,
    month: MonthLike = None,
    out: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Select each message's best receipt by priority: seen, delivered, sent, rejected, other."""
    return _build_and_save_stage(
        "best_delivery", MonthPlan(spark, source, month, settings), out
    )


def click_fact(
    spark: SparkSession,
    source: SourceLike,
    month: MonthLike = None,
    out: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build the year-to-date fact table: one row per campaign, link and message, with a click flag.

    To build it from the saved stages instead, pass this stage to ``monthly_run`` as ``only_stage``.
    """
    return _build_and_save_stage(
        "click_fact", MonthPlan(spark, source, month, settings), out
    )


def click_rate_summary(
    spark: SparkSession,
    source: SourceLike,
    month: MonthLike = None,
    out: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute the month's click rate among doctors and students, by campaign and speciality."""
    return _build_and_save_stage(
        "click_rate_summary", MonthPlan(spark, source, month, settings), out
    )


def age_report(
    spark: SparkSession,
    source: SourceLike,
    month: MonthLike = None,
    out: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Aggregate the month's engagement by content, speciality and months since publication."""
    return _build_and_save_stage(
        "age_report", MonthPlan(spark, source, month, settings), out
    )


def template_report(
    spark: SparkSession,
    source: SourceLike,
    month: MonthLike = None,
    out: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Aggregate the month's engagement by content, channel and template text."""
    return _build_and_save_stage(
        "template_report", MonthPlan(spark, source, month, settings), out
    )


def age_report_corrected(
    spark: SparkSession,
    source: SourceLike,
    month: MonthLike = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build the age report with SPQs and January included, and test suffixes matched literally.

    Each correction is a separate setting that ``age_report`` also accepts. This report is not
    saved, so it cannot overwrite the official one.
    """
    corrected_settings = replace(
        settings, include_spqs=True, include_january=True, literal_test_suffixes=True
    )
    return MonthPlan(spark, source, month, corrected_settings).age_report


def report_base(
    spark: SparkSession,
    source: SourceLike,
    month: MonthLike = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the fact rows underlying the two engagement reports, for drill-down analysis."""
    return MonthPlan(spark, source, month, settings).report_base


def audience(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return the speciality, account type and state of every user with a profile."""
    return load_audience(Sources.of(spark, source))


def campaign_templates(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return the template of every campaign, without filtering by date."""
    sources = Sources.of(spark, source)
    campaigns_df = campaigns.with_templates(
        campaigns.normalise(sources["campaigns"]), sources["lookups"]
    )
    return campaigns_df.select("campaign_id", "template_name", "template_content")


def transaction_ids(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Explode each campaign's transaction list with positions; treat a malformed list as one id."""
    return transactions.explode_ids_with_position(
        campaigns.normalise(Sources.of(spark, source)["campaigns"])
    )


def content_specialities(
    spark: SparkSession, source: SourceLike, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each catalog item's specialities, sorted and concatenated into one string."""
    sources = Sources.of(spark, source)
    items_df = _catalog_keys(sources, settings)
    content_types = settings.content_types
    return content.with_specialities(
        items_df, sources["content_terms"], sources["lookups"], content_types
    )


def content_tags(
    spark: SparkSession, source: SourceLike, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each catalog item's primary and secondary tags as sorted, concatenated strings."""
    sources = Sources.of(spark, source)
    items_df = _catalog_keys(sources, settings)
    return content.with_tags(items_df, sources["content_terms"], sources["lookups"])


def content_reach(
    spark: SparkSession, source: SourceLike, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each catalog item's exact distinct reader count and view count over all time."""
    sources = Sources.of(spark, source)
    items_df = _catalog_keys(sources, settings)
    return content.with_reach(
        items_df, content.compute_reach(sources, settings.content_types)
    )


def catalog_new_content_type(
    spark: SparkSession,
    source: SourceLike,
    added: ContentType = PODCAST,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Preview the catalog with an additional content type (podcasts by default)."""
    extended_settings = replace(
        settings, content_types=(*settings.content_types, added)
    )
    return MonthPlan(spark, source, None, extended_settings).content_catalog


def _catalog_keys(sources: Sources, settings: Settings) -> DataFrame:
    items_df = content.filter_catalog_items(
        sources["content_items"], settings.content_types
    )
    return items_df.select(*content.ITEM_KEY)


def _build_and_save_stage(stage: str, plan: MonthPlan, out: str | None) -> DataFrame:
    store = StageStore(plan.sources.spark, out, plan.month)
    return save_stage(store, stage, getattr(plan, stage), plan.settings)
