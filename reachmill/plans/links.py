"""Short links, each keyed by a UTM source and shared by all campaigns that use that source."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reachmill.functions.text import remove_suffix
from reachmill.functions.times import midnight
from reachmill.operators.hot_keys import hot_keys_from_counts
from reachmill.operators.joins import join_skewed
from reachmill.operators.profiles import ProfiledTable, ProfileSpec
from reachmill.operators.rows import drop_null_rows
from reachmill.period import Month
from reachmill.settings import Settings

# LIKE patterns for self-test and A/B test links, and the suffix of a released link.
TEST_PATTERNS = ("%_self", "%_ab")
RELEASE_SUFFIX = "_final"

UTM_SOURCE_COLUMN = "campaign_utmsource"
UTM_SOURCE_PROFILE_SPEC = ProfileSpec(keys=[UTM_SOURCE_COLUMN])


def real_links(
    dictionary: DataFrame, short_urls: DataFrame, month: Month, settings: Settings
) -> DataFrame:
    """Return non-test links with complete metadata created since the reporting year began."""
    metadata_cols = ["service_code", "page_id", "user_name"]
    utm_source = remove_suffix("campaign", RELEASE_SUFFIX).alias("campaign_utmsource")
    entries = (
        drop_null_rows(dictionary, "url_key", "campaign", *metadata_cols)
        .where(F.col("created_at") >= midnight(month.year_start))
        .where(~_is_test(F.col("campaign"), settings))
        .select("url_key", utm_source, *metadata_cols)
    )
    urls = drop_null_rows(short_urls, "url_key", "created_at").withColumnRenamed(
        "id", "shorturl_id"
    )
    return join_skewed(entries, urls, "url_key")


def join_campaign_links(campaigns: ProfiledTable, links: ProfiledTable) -> DataFrame:
    """Join campaigns to links on UTM source, dropping campaigns without links.

    Hot keys are based on output size (campaigns times links), so a source can be hot even when
    neither input is skewed.
    """
    campaign_counts = campaigns.sizes(UTM_SOURCE_COLUMN)
    link_counts = links.sizes(UTM_SOURCE_COLUMN)
    pair_counts = {
        source: campaign_counts.get(source, 1) * link_counts.get(source, 1)
        for source in campaign_counts | link_counts
    }
    hot = hot_keys_from_counts(
        campaigns.rows.sparkSession, pair_counts, UTM_SOURCE_COLUMN
    )
    return join_skewed(
        campaigns.rows, links.rows, UTM_SOURCE_COLUMN, hot=hot, by="campaign_id"
    )


def distinct_links(links: DataFrame) -> DataFrame:
    """Deduplicate by source and link, counting each link's dictionary entries as ``copies``."""
    return links.groupBy("campaign_utmsource", "shorturl_id").agg(
        F.expr("count(*) AS copies")
    )


def count_links_per_source(unique_links: DataFrame) -> DataFrame:
    """Count distinct ``links`` and total ``link_rows`` (including duplicates) per source."""
    return unique_links.groupBy("campaign_utmsource").agg(
        F.expr("count(*) AS links"), F.expr("sum(copies) AS link_rows")
    )


def _is_test(label: Column, settings: Settings) -> Column:
    underscore = r"\_" if settings.literal_test_suffixes else "_"
    is_self_test, is_ab_test = (
        label.ilike(pattern.replace("_", underscore)) for pattern in TEST_PATTERNS
    )
    return is_self_test | is_ab_test
