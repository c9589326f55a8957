"""Content popularity, readership and item-to-item transitions."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachmill.functions.times import midnight, months_apart, within
from reachmill.operators.graphs import page_rank
from reachmill.operators.hot_keys import detect_hot_keys, deduplicate_hot_keys
from reachmill.operators.joins import join_skewed, with_lookup_names
from reachmill.operators.ordered import find_successors_within_gap
from reachmill.operators.rows import drop_null_rows, top_per_group
from reachmill.period import Month, MonthLike
from reachmill.plans import audience, campaigns
from reachmill.plans.content import (
    ITEM_KEY,
    filter_known_items,
    extract_page_views,
    with_item_key,
)
from reachmill.settings import DEFAULTS, Settings
from reachmill.sources.tables import SourceLike, Sources
from reachmill.sources.workspace import materialize

# Two reads further apart than this belong to different sessions.
MAX_TRANSITION_GAP = timedelta(minutes=30)

_NEXT_ITEM_COLUMNS = ["next_type", "next_id"]


def top_content_by_speciality(
    spark: SparkSession,
    source: SourceLike,
    month: MonthLike = None,
    size: int = 10,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the month's top ``size`` items per speciality, ranked by distinct readers."""
    sources = Sources.of(spark, source)
    per_user = (
        _get_monthly_views(sources, Month.parse(month), settings)
        .groupBy("uid", *ITEM_KEY)
        .count()
    )
    specialists = drop_null_rows(
        audience.load_profiles(sources, "speciality"), "speciality"
    )
    per_item = (
        join_skewed(per_user, specialists, "uid")
        .groupBy("speciality", *ITEM_KEY)
        .agg(F.expr("count(*) AS readers"), F.expr("sum(count) AS views"))
        .join(sources["content_items"].select(*ITEM_KEY, "title"), ITEM_KEY)
    )
    top_items = top_per_group(
        per_item, "speciality", [F.desc("readers"), F.desc("views"), *ITEM_KEY], size
    )
    return top_items.select(
        "speciality", "place", *ITEM_KEY, "title", "readers", "views"
    )


def unpromoted_content(
    spark: SparkSession,
    source: SourceLike,
    month: MonthLike = None,
    quiet_months: int = 3,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Find campaign candidates: unpromoted items with more readers than their type's median.

    An item is unpromoted if no campaign sent it in the ``quiet_months`` months up to and
    including ``month``.
    """
    sources = Sources.of(spark, source)
    month = Month.parse(month)
    views = _get_monthly_views(sources, month, settings)
    reader_counts = views.groupBy(*ITEM_KEY).agg(
        F.expr("count(DISTINCT uid) AS readers")
    )
    items = materialize(filter_known_items(reader_counts, sources["content_items"]))
    # The exact median is cheap: it keeps one counter per distinct reader count, and there are few.
    medians = items.groupBy("content_type").agg(
        F.expr("median(readers) AS type_median")
    )

    sent_campaigns = campaigns.normalise(sources["campaigns"]).where(
        F.col("final_datetime") < midnight(month.end)
    )
    lookup_spec = {"service_name": ("campaign_service_id", "services")}
    promotions = (
        with_item_key(
            with_lookup_names(sent_campaigns, sources["lookups"], lookup_spec),
            settings.all_types,
        )
        .groupBy(*ITEM_KEY)
        .agg(F.expr("max(final_datetime) AS last_promoted_at"))
    )
    cutoff = midnight(month.plus(1 - quiet_months).start)
    return (
        join_skewed(items, medians, "content_type")
        .where("readers > type_median")
        .join(promotions, ITEM_KEY, "left")
        .where(F.isnull("last_promoted_at") | (F.col("last_promoted_at") < cutoff))
    )


def content_shelf_life(
    spark: SparkSession,
    source: SourceLike,
    month: MonthLike = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Aggregate the month's views per item by content type and age in months, capped at 12.

    Unread items are included, so the result shows how quickly each type's readership decays.
    """
    sources = Sources.of(spark, source)
    month = Month.parse(month)
    age = F.least(months_apart("published_at", midnight(month.start)), F.lit(12))
    return (
        sources["content_items"]
        .where(F.col("published_at") < midnight(month.end))
        .join(
            _get_monthly_views(sources, month, settings).groupBy(*ITEM_KEY).count(),
            ITEM_KEY,
            "left",
        )
        .groupBy("content_type", age.alias("age_months"))
        .agg(
            F.expr("count(*) AS items"),
            F.expr("count(count) AS items_read"),
            F.expr("coalesce(sum(count), 0) AS views"),
            F.expr("median(coalesce(count, 0)) AS median_views"),
        )
    )


def next_content(
    spark: SparkSession,
    source: SourceLike,
    size: int = 5,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return each item's most frequent next items, with their share of its outgoing transitions."""
    transitions = materialize(
        _build_item_transitions(Sources.of(spark, source), settings)
    )
    outgoing_totals = transitions.groupBy(*ITEM_KEY).agg(
        F.expr("sum(moves) AS leaving")
    )
    top_transitions = top_per_group(
        transitions, ITEM_KEY, [F.desc("moves"), *_NEXT_ITEM_COLUMNS], size
    )
    return top_transitions.join(outgoing_totals, ITEM_KEY).selectExpr(
        *ITEM_KEY, "place", *_NEXT_ITEM_COLUMNS, "moves", "moves / leaving AS share"
    )


def content_rank(
    spark: SparkSession,
    source: SourceLike,
    iterations: int = 20,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Rank items by PageRank over the item transition graph, weighted by transition count."""
    transitions = _build_item_transitions(Sources.of(spark, source), settings)
    ranks = page_rank(transitions, ITEM_KEY, _NEXT_ITEM_COLUMNS, "moves", iterations)
    return ranks.withColumnRenamed("weight_in", "moves_in")


def count_item_transitions(views: DataFrame, items: DataFrame) -> DataFrame:
    """Count consecutive reads within a user session for each ordered pair of distinct items."""
    valid_views = deduplicate_hot_keys(drop_null_rows(views, "occurred_at"), "uid")
    known_item_views = filter_known_items(
        valid_views, items, detect_hot_keys(views, ITEM_KEY), by=["uid", "occurred_at"]
    )
    reads = materialize(known_item_views.select("uid", "occurred_at", *ITEM_KEY))
    consecutive_reads = find_successors_within_gap(
        reads, "uid", "occurred_at", ITEM_KEY, MAX_TRANSITION_GAP
    ).selectExpr(
        "previous_content_type AS content_type",
        "previous_content_id AS content_id",
        "content_type AS next_type",
        "content_id AS next_id",
    )
    transitions = consecutive_reads.where(
        "content_type != next_type OR content_id != next_id"
    )
    return transitions.groupBy(*ITEM_KEY, *_NEXT_ITEM_COLUMNS).agg(
        F.expr("count(*) AS moves")
    )


def _build_item_transitions(sources: Sources, settings: Settings) -> DataFrame:
    views = extract_page_views(sources["user_activities"], settings.all_types)
    return count_item_transitions(views, sources["content_items"])


def _get_monthly_views(sources: Sources, month: Month, settings: Settings) -> DataFrame:
    views = extract_page_views(sources["user_activities"], settings.all_types)
    return views.where(within("occurred_at", *month.bounds))
