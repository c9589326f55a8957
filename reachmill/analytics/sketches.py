"""Approximate dashboard metrics from sketches whose size is independent of the input size."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachmill.analytics.readers import get_signed_in_views
from reachmill.functions.codes import DELIVERED, SENT
from reachmill.functions.text import NOT_FOUND
from reachmill.functions.times import exact_seconds, month_start
from reachmill.operators.joins import join_skewed
from reachmill.operators.rows import drop_null_rows
from reachmill.plans import audience
from reachmill.plans.content import ITEM_KEY, filter_known_items, extract_page_views
from reachmill.settings import DEFAULTS, Settings
from reachmill.sources.parquet_files import replace_table
from reachmill.sources.tables import SourceLike, Sources
from reachmill.sources.workspace import resolve_output_folder

# HyperLogLog with 2^13 buckets: at most 8 KB, 1.2% standard error, exact at low cardinality.
_READERS_SKETCH = "hll_sketch_agg(uid, 13) AS readers"

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000

_MERGE_GROUPS = 256


def approx_content_reach(
    spark: SparkSession, source: SourceLike, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute exact views and approximate distinct readers per item, per content type and overall.

    Views are scanned once; the rollup totals are computed by merging the per-item sketches.
    """
    sources = Sources.of(spark, source)
    item_sketches = (
        extract_page_views(sources["user_activities"], settings.all_types)
        .groupBy(*ITEM_KEY)
        .agg(F.expr("count(*) AS views"), F.expr(_READERS_SKETCH))
    )
    totals = (
        filter_known_items(item_sketches, sources["content_items"])
        .rollup(*ITEM_KEY)
        .agg(
            F.expr("sum(views) AS popularity"),
            F.expr("hll_sketch_estimate(hll_union_agg(readers)) AS reach_estimate"),
        )
    )
    return totals.where("popularity > 0")


def approx_reach_to_date(
    spark: SparkSession, source: SourceLike, out: str | None = None
) -> DataFrame:
    """Estimate monthly and cumulative distinct users per speciality and activity type.

    The monthly sketches are written to ``<out>/audience_sketches``, and the result is computed
    from that table alone.
    """
    sources = Sources.of(spark, source)
    profiles = audience.load_profiles(sources, "speciality")
    sketches = build_monthly_sketches(sources["user_activities"], profiles)
    return reach_to_date(
        replace_table(
            sketches, f"{resolve_output_folder(spark, out)}/audience_sketches"
        )
    )


def build_monthly_sketches(activities: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return a view count and an HLL sketch of users per speciality, activity type and month."""
    type_col = "activity_service_type_id"
    user_view_counts = (
        drop_null_rows(get_signed_in_views(activities), type_col)
        .groupBy("uid", type_col, month_start("occurred_at").alias("activity_month"))
        .count()
    )
    return (
        join_skewed(user_view_counts, profiles, "uid", "left")
        .fillna({"speciality": NOT_FOUND})
        .groupBy("speciality", type_col, "activity_month")
        .agg(F.expr("sum(count) AS views"), F.expr(_READERS_SKETCH))
    )


def reach_to_date(sketches: DataFrame) -> DataFrame:
    """Merge monthly sketches into cumulative reach. Duplicate sketches do not inflate the count."""
    cumulative_window = "OVER (PARTITION BY speciality, activity_service_type_id ORDER BY activity_month)"
    return sketches.distinct().selectExpr(
        *("speciality", "activity_service_type_id", "activity_month", "views"),
        "hll_sketch_estimate(readers) AS reach_month",
        f"hll_sketch_estimate(hll_union_agg(readers) {cumulative_window}) AS reach_to_date",
    )


def approx_delivery_latency(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Estimate sent-to-delivered latency percentiles, in seconds, per channel and send month."""
    logs = drop_null_rows(
        Sources.of(spark, source)["notification_logs"], "temp_id", "channel"
    )
    quantiles = (
        f"approx_percentile(latency, array(0.5, 0.9, 0.99), {_QUANTILE_ACCURACY}) AS q"
    )
    return (
        logs.where(f"status IN ({SENT}, {DELIVERED})")
        .groupBy("temp_id", "channel")
        .agg(
            F.expr(f"min(logged_at) FILTER (WHERE status = {SENT}) AS sent_at"),
            F.expr(
                f"min(logged_at) FILTER (WHERE status = {DELIVERED}) AS delivered_at"
            ),
        )
        .where("delivered_at >= sent_at")
        .withColumn("latency", exact_seconds("sent_at", "delivered_at"))
        .groupBy("channel", month_start("sent_at").alias("send_month"))
        .agg(F.expr("count(*) AS messages"), F.expr(quantiles))
        .selectExpr("* EXCEPT (q)", "q[0] AS p50", "q[1] AS p90", "q[2] AS p99")
    )


def approx_heavy_links(
    spark: SparkSession, source: SourceLike, share: float = 0.005
) -> DataFrame:
    """Find heavy-hitter links with at least ``share`` of all visits in a single pass.

    The sketch is sized to keep its error below ``0.1 * share`` and the threshold is lowered to
    ``0.9 * share``, so there are no false negatives, and no link below ``0.8 * share`` is returned.
    """
    visits = drop_null_rows(
        Sources.of(spark, source)["short_url_visits"], "short_url_id"
    )
    top_k = int(1 / (0.8 * share)) + 1
    num_counters = int(50 / share)
    # Merge the per-partition sketches in two stages so that no single task has to read them all.
    partial_sketches = visits.groupBy(F.spark_partition_id() % _MERGE_GROUPS).agg(
        F.expr(f"approx_top_k_accumulate(short_url_id, {num_counters}) AS sketch"),
        F.expr("count(*) AS visits"),
    )
    summary = partial_sketches.groupBy(F.lit("all")).agg(
        F.expr(
            f"approx_top_k_estimate(approx_top_k_combine(sketch, {num_counters}), {top_k}) AS top"
        ),
        F.expr("sum(visits) AS total_visits"),
    )
    links = summary.selectExpr(
        "inline(top) AS (short_url_id, visits_estimate)", "total_visits"
    )
    return links.where(F.expr("visits_estimate / total_visits") >= 0.9 * share)
