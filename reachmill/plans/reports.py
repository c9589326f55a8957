"""The click-rate summary and the two engagement reports.

Each takes the campaigns to report on and their *exposure*: the click fact aggregated to one row
per ``campaign_id`` and ``uid``, with ``fact_rows`` and ``clicks`` totals.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reachmill.functions.codes import decode
from reachmill.functions.rates import percent
from reachmill.functions.times import (
    try_parse_timestamp,
    month_start,
    months_apart,
    within,
)
from reachmill.operators.bitmaps import with_new_member_counts
from reachmill.operators.hot_keys import Hot
from reachmill.operators.joins import join_skewed
from reachmill.operators.rows import drop_null_rows
from reachmill.period import Month
from reachmill.plans import content
from reachmill.settings import Settings
from reachmill.sources.schemas import get_stage_columns

_CONTENT_KEY = ["service_name", "campaign_content_id"]

REPORT_BASE_COLUMNS = [
    *("campaign_id", "shorturl_id", "temp_id", "uid", *_CONTENT_KEY, "channel_name"),
    *(
        "template_content",
        "final_datetime",
        "user_clicked",
        "speciality",
        "usertype",
        "state",
    ),
    "publication_date",
]


def is_report_channel(settings: Settings) -> Column:
    return F.col("channel_name").isin(list(settings.report_channels))


def filter_sent_in_month(df: DataFrame, month: Month, settings: Settings) -> DataFrame:
    """Filter campaigns or fact rows to those sent during the month on a report channel."""
    in_month = within("final_datetime", *month.bounds)
    return df.where(in_month & is_report_channel(settings))


def compute_exposure_from_fact(fact: DataFrame) -> DataFrame:
    """Aggregate exposure from existing fact rows, such as a persisted stage."""
    return fact.groupBy("campaign_id", "uid").agg(
        F.expr("count(*) AS fact_rows"), F.expr("sum(user_clicked) AS clicks")
    )


def get_item_dates(items: DataFrame, settings: Settings) -> DataFrame:
    """Return ``type``, ``type_id`` and ``publication_date`` for catalog items in the source."""
    types = settings.content_types
    return content.filter_catalog_items(items, types).select(
        content.type_attribute(types, "label").alias("type"),
        F.expr("content_id AS type_id"),
        F.expr("published_at AS publication_date"),
    )


def get_catalog_dates(catalog: DataFrame) -> DataFrame:
    """Return the same result as ``get_item_dates`` from a persisted catalog."""
    publication_date = try_parse_timestamp("publication_date").alias("publication_date")
    return catalog.select("type", "type_id", publication_date)


def with_dated_content(
    campaigns: DataFrame, dates: DataFrame, settings: Settings
) -> DataFrame:
    """Add ``publication_date``, keeping only campaigns for dated content of in-scope services."""
    content_dates = (
        dates.where("type_id != 0 AND publication_date IS NOT NULL")
        .select(
            decode("type", settings.service_of_type).alias("service_name"),
            F.expr("type_id AS campaign_content_id"),
            "publication_date",
        )
        .where(F.col("service_name").isin(list(settings.services_in_scope)))
    )
    return join_skewed(campaigns, content_dates, _CONTENT_KEY)


def report_base(
    campaigns: DataFrame,
    fact: DataFrame,
    audience: DataFrame,
    hot_campaigns: Hot = None,
    hot_users: Hot = None,
) -> DataFrame:
    """Return the campaigns' fact rows, enriched with recipient and content attributes."""
    clicks_df = fact.select(
        "campaign_id", "shorturl_id", "temp_id", "uid", "user_clicked"
    )
    with_profiles = join_skewed(
        clicks_df, audience, "uid", "left", hot_users, by="temp_id"
    )
    enriched_df = join_skewed(
        with_profiles, campaigns, "campaign_id", hot=hot_campaigns, by="temp_id"
    )
    return enriched_df.select(*REPORT_BASE_COLUMNS)


def click_rate_summary(
    campaigns: DataFrame, exposure: DataFrame, audience: DataFrame, settings: Settings
) -> DataFrame:
    """Compute clicks per 100 users by campaign, speciality and account type.

    Clicks are summed over links and messages while users count once, so rates can exceed 100.
    """
    eligible_users = drop_null_rows(audience, "speciality").where(
        F.col("usertype").isin(list(settings.summary_user_types))
    )
    counts = (
        join_skewed(exposure, eligible_users, "uid")
        .groupBy("campaign_id", "speciality", "usertype")
        .agg(
            F.expr("count(*) AS uid_count"), F.expr("sum(clicks) AS user_clicked_count")
        )
    )
    return (
        counts.join(campaigns.select("campaign_id", *_CONTENT_KEY), "campaign_id")
        .withColumn("click_rate", percent("user_clicked_count", "uid_count"))
        .select(*get_stage_columns("click_rate_summary"))
    )


def content_age() -> Column:
    """Return the number of calendar months between content publication and campaign send."""
    return months_apart("publication_date", "final_datetime")


def age_report(
    campaigns: DataFrame,
    exposure: DataFrame,
    audience: DataFrame,
    hot_campaigns: Hot = None,
) -> DataFrame:
    """Aggregate engagement by content, speciality, content age and send month.

    The age buckets are ``1`` (one month or less), ``2``, ``3`` and ``3+`` (more than three).
    Users without a speciality are excluded.
    """
    age = content_age()
    age_bucket = F.when(age > 3, "3+").otherwise(
        F.greatest(age, F.lit(1)).cast("string")
    )
    dimensions = campaigns.select(
        "campaign_id", *_CONTENT_KEY, age_bucket.alias("month_diff"), _report_date()
    )
    specialists = drop_null_rows(audience, "speciality").select("uid", "speciality")
    with_profiles = join_skewed(exposure, specialists, "uid")
    joined_df = join_skewed(
        with_profiles, dimensions, "campaign_id", hot=hot_campaigns, by="uid"
    )
    report = _aggregate_engagement(
        joined_df, *_CONTENT_KEY, "speciality", "month_diff", "report_date"
    )
    return report.select(*get_stage_columns("age_report"))


def template_report(
    campaigns: DataFrame, exposure: DataFrame, hot_campaigns: Hot = None
) -> DataFrame:
    """Aggregate engagement by content, channel, exact template text and send month."""
    keys = [*_CONTENT_KEY, "channel_name", "template_content", "report_date"]
    # Group by a hash of the keys to keep template text out of the large shuffles.
    digest = F.unhex(F.sha2(F.to_json(F.struct(*keys)), 256)).alias("digest")
    dimensions = campaigns.select("*", _report_date()).select(
        "campaign_id", digest, *keys
    )
    digests = dimensions.select("campaign_id", "digest")
    joined_df = join_skewed(
        exposure, digests, "campaign_id", hot=hot_campaigns, by="uid"
    )
    report = _aggregate_engagement(joined_df, "digest").join(
        dimensions.drop("campaign_id").distinct(), "digest"
    )
    return report.select(*get_stage_columns("template_report"))


def _report_date() -> Column:
    return F.date_format(month_start("final_datetime"), "dd-MM-yyyy").alias(
        "report_date"
    )


def _aggregate_engagement(df: DataFrame, *keys: str) -> DataFrame:
    counts = with_new_member_counts(
        df, keys, "campaign_id", "uid", ["fact_rows", "clicks"]
    )
    return counts.groupBy(*keys).agg(
        F.expr("sum(fact_rows) AS count_uid"),
        F.expr("sum(new_members) AS distinct_uid"),
        F.expr("sum(clicks) AS count_user_clicked"),
        F.expr("count(DISTINCT campaign_id) AS unique_campaign_id"),
    )
