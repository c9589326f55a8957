"""Checks that link visits are genuine recipient clicks, as the reports assume."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachmill.operators.joins import join_skewed
from reachmill.operators.ordered import trailing_sum
from reachmill.period import MonthLike
from reachmill.plans.clicks import deduplicate_user_visits
from reachmill.plans.month import MonthPlan
from reachmill.settings import DEFAULTS, Settings
from reachmill.sources.tables import SourceLike, Sources
from reachmill.sources.workspace import materialize


def link_visitor_mix(
    spark: SparkSession,
    source: SourceLike,
    month: MonthLike = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Break down each sent link's visits by recipients, other users and anonymous visitors.

    Many visits from non-recipients indicate a forwarded link; the reports exclude those visits.
    """
    plan = MonthPlan(spark, source, month, settings)
    deliveries = plan.deliveries_of(plan.owned_transactions)
    links = plan.links_of(plan.window)
    recipients = join_skewed(
        deliveries, links, "campaign_id", hot=plan.hot_campaigns, by="temp_id"
    )
    return compute_visitor_mix(recipients, plan.sources["short_url_visits"])


def compute_visitor_mix(recipients: DataFrame, visits: DataFrame) -> DataFrame:
    """Compute the visitor mix from (link, recipient) pairs, using a union instead of a join."""
    sent_rows = recipients.selectExpr(
        "shorturl_id", "uid", "true AS sent", "0L AS visits"
    )
    visit_rows = visits.selectExpr(
        "short_url_id AS shorturl_id",
        "coalesce(uid, 0) AS uid",
        "false AS sent",
        "1L AS visits",
    )
    link_user_stats = (
        sent_rows.unionByName(visit_rows)
        .groupBy("shorturl_id", "uid")
        .agg(F.expr("bool_or(sent) AS sent"), F.expr("sum(visits) AS visits"))
    )
    is_recipient = "uid != 0 AND sent"
    is_other_user = "uid != 0 AND NOT sent"
    link_stats = link_user_stats.groupBy("shorturl_id").agg(
        F.expr("bool_or(sent) AS was_sent"),
        F.expr(f"count_if({is_recipient}) AS recipients"),
        F.expr(f"sum(IF({is_recipient}, visits, 0)) AS recipient_visits"),
        F.expr(f"count_if({is_recipient} AND visits > 0) AS recipient_visitors"),
        F.expr(f"sum(IF({is_other_user}, visits, 0)) AS other_visits"),
        F.expr(f"count_if({is_other_user}) AS other_visitors"),
        F.expr("sum(IF(uid = 0, visits, 0)) AS anonymous_visits"),
    )
    return link_stats.where("was_sent").drop("was_sent")


def link_target_mismatches(
    spark: SparkSession,
    source: SourceLike,
    month: MonthLike = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Find campaigns with links that point to a page other than the promoted content.

    The reports attribute every click to the promoted content, so ``stray_visits`` are attributed
    to an item that the visitor never reached.
    """
    plan = MonthPlan(spark, source, month, settings)
    visit_counts = (
        plan.sources["short_url_visits"]
        .groupBy(F.expr("short_url_id AS shorturl_id"))
        .count()
    )

    def aggregate_links(prefix: str, *keys: str) -> DataFrame:
        links = plan.real_links.withColumnRenamed("page_id", "campaign_content_id")
        distinct_links = links.select(*keys, "shorturl_id").distinct()
        link_visits = join_skewed(distinct_links, visit_counts, "shorturl_id", "left")
        return link_visits.groupBy(*keys).agg(
            F.expr(f"count(*) AS {prefix}links"),
            F.expr(f"coalesce(sum(count), 0) AS {prefix}visits"),
        )

    join_keys = ["campaign_utmsource", "campaign_content_id"]
    content_campaigns = plan.window.where("campaign_content_id != 0")
    campaign_totals = join_skewed(
        content_campaigns, aggregate_links("", join_keys[0]), join_keys[0]
    )
    comparison = join_skewed(
        campaign_totals, aggregate_links("right_", *join_keys), join_keys, "left"
    ).selectExpr(
        *("campaign_id", "campaign_content_id", "links"),
        "links - coalesce(right_links, 0) AS stray_links",
        "visits",
        "visits - coalesce(right_visits, 0) AS stray_visits",
    )
    return comparison.where("stray_links > 0")


def visit_bursts(
    spark: SparkSession, source: SourceLike, min_visits: int = 10, seconds: int = 60
) -> DataFrame:
    """Find (link, user) pairs with at least ``min_visits`` visits in a rolling ``seconds`` window.

    Such bursts indicate link scanners rather than human clicks. ``peak_at`` is in UTC.
    """
    visits = materialize(
        deduplicate_user_visits(Sources.of(spark, source)["short_url_visits"])
    )
    key_cols = ["short_url_id", "uid"]
    window_duration = timedelta(seconds=seconds)
    rolling_counts = trailing_sum(
        visits.selectExpr("*", "1 AS one"),
        key_cols,
        "visited_at",
        "one",
        window_duration,
    )
    count_histogram = rolling_counts.groupBy(*key_cols, "in_span").agg(
        F.expr("min(visited_at) AS first_at"), F.expr("count(*) AS visits")
    )
    peaks = count_histogram.groupBy(*key_cols).agg(
        F.expr("max(in_span) AS peak_visits"),
        F.expr("max_by(first_at, in_span) AS peak_at"),
        F.expr("sum(visits) AS visits"),
    )
    return peaks.where(F.col("peak_visits") >= min_visits)
