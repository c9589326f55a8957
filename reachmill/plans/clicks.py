"""Click attribution: match link visits to delivered messages.

A *delivery* is a message with its owning campaign and best receipt. Its ``listings`` column
counts the occurrences of its transaction in the campaign's transaction list.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachmill.functions.times import time_of_day, to_local
from reachmill.operators.hot_keys import Hot
from reachmill.operators.joins import fits_broadcast, join_skewed
from reachmill.operators.parallel import estimate_num_tasks
from reachmill.operators.rows import drop_null_rows, repeat_rows
from reachmill.plans.links import count_links_per_source
from reachmill.settings import Settings
from reachmill.sources.schemas import get_stage_columns
from reachmill.sources.summaries import Measure, Summary

# The latest visit per user and link, which is the only visit data the monthly run needs.
LAST_VISITS = Summary(
    ["short_url_id", "uid"], {"last_visit": Measure("MAX", "visited_at")}
)

# Memory footprint of a fact row, including names and template text, relative to an ID-only row.
_FACT_ROW_WEIGHT = 4


def deduplicate_user_visits(visits: DataFrame) -> DataFrame:
    """Return timestamped visits by known users, dropping duplicates from repeated loads."""
    valid_visits = drop_null_rows(visits, "short_url_id", "visited_at").where(
        "uid != 0"
    )
    return valid_visits.select("short_url_id", "uid", "visited_at").distinct()


def last_clicks(last_visits: DataFrame, settings: Settings) -> DataFrame:
    """Convert each last visit timestamp to a local click date and time."""
    clicked_at = to_local("last_visit", settings.utc_offset_minutes)
    return last_visits.select(
        "short_url_id",
        "uid",
        F.to_date(clicked_at).alias("click_date"),
        time_of_day(clicked_at).alias("click_time"),
    )


def build_link_clicks(
    deliveries: DataFrame,
    link_keys: DataFrame,
    clicks: DataFrame,
    hot_campaigns: Hot = None,
    hot_users: Hot = None,
    tasks: int | None = None,
) -> DataFrame:
    """Join each delivery to its campaign's links and the recipient's last click on each link.

    ``link_keys`` has one row per campaign and link. Clicks count regardless of when they occurred.
    ``tasks`` sets the partition count for joins that require a shuffle.
    """
    join = partial(join_skewed, by="temp_id", tasks=tasks)
    sent_links = join(deliveries, link_keys, "campaign_id", hot=hot_campaigns)
    clicks = clicks.withColumnRenamed("short_url_id", "shorturl_id")
    joined = join(sent_links, clicks, ["shorturl_id", "uid"], "left", hot_users)
    return joined.withColumn(
        "user_clicked", F.expr("CAST(click_date IS NOT NULL AS bigint)")
    )


def click_fact(
    campaign_links: DataFrame,
    deliveries: DataFrame,
    clicks: DataFrame,
    hot_campaigns: Hot = None,
    hot_users: Hot = None,
    tasks: int | None = None,
) -> DataFrame:
    """Build the click fact table, with one row per link row, message and listing of a campaign.

    Clicks are matched on IDs only. Names and template text are joined last to avoid shuffling
    them once per fact row. ``campaign_links`` is read twice and should be materialized.
    ``tasks`` sets the partition count for the wide rows; see ``estimate_fact_tasks``.
    """
    link_keys = campaign_links.select("campaign_id", "shorturl_id").distinct()
    attributes = campaign_links.drop("transaction_id")
    link_clicks = build_link_clicks(
        deliveries, link_keys, clicks, hot_campaigns, hot_users, tasks
    )
    if tasks is not None and fits_broadcast(attributes):
        link_clicks = link_clicks.repartition(tasks, "temp_id", "shorturl_id")
    fact = join_skewed(
        link_clicks,
        attributes,
        link_keys.columns,
        hot=hot_campaigns,
        by="temp_id",
        tasks=tasks,
    )
    return repeat_rows(fact, "listings").select(*get_stage_columns("click_fact"))


def estimate_fact_tasks(campaign_links: DataFrame, messages: DataFrame) -> int:
    """Estimate the click fact's task count from materialized inputs that have ``campaign_id``.

    When the fact is written partitioned by month, each task first sorts its rows, text included.
    """
    link_counts = campaign_links.groupBy("campaign_id").agg(F.expr("count(*) AS links"))
    message_counts = messages.groupBy("campaign_id").agg(F.expr("count(*) AS messages"))
    num_rows = (
        link_counts.join(message_counts, "campaign_id")
        .selectExpr("sum(links * messages)")
        .first()[0]
        or 0
    )
    return estimate_num_tasks(messages.sparkSession, num_rows * _FACT_ROW_WEIGHT)


def with_link_counts(campaigns: DataFrame, links: DataFrame) -> DataFrame:
    """Add the ``links`` and ``link_rows`` counts, dropping campaigns without links."""
    return join_skewed(campaigns, count_links_per_source(links), "campaign_utmsource")


def clicked_rows(
    links: DataFrame, last_visits: DataFrame, hot_links: Hot = None
) -> DataFrame:
    """Count the visited link rows per user and UTM source as ``clicked_rows``.

    This and ``link_rows`` are enough to compute sums over the click fact. Aggregating per source
    avoids fanning out messages or campaigns by their links.
    """
    visitors = drop_null_rows(last_visits, "uid", "last_visit").select(
        "short_url_id", "uid"
    )
    source_links = links.withColumnRenamed("shorturl_id", "short_url_id")
    visited = join_skewed(
        visitors, source_links, "short_url_id", hot=hot_links, by="uid"
    )
    return visited.groupBy("uid", "campaign_utmsource").agg(
        F.expr("sum(copies) AS clicked_rows")
    )


def with_clicked_rows(
    messages: DataFrame, click_counts: DataFrame, hot_users: Hot = None
) -> DataFrame:
    """Add ``clicked_rows`` for each message's user and UTM source, defaulting to 0."""
    joined = join_skewed(
        messages, click_counts, ["uid", "campaign_utmsource"], "left", hot_users
    )
    return joined.withColumn("clicked_rows", F.expr("coalesce(clicked_rows, 0)"))
