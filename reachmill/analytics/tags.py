"""Reach metrics and community detection for topic tags."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachmill.operators.graphs import detect_communities
from reachmill.operators.hot_keys import detect_hot_keys, salt
from reachmill.operators.joins import join_skewed, get_lookup_dimension
from reachmill.operators.parallel import estimate_num_tasks
from reachmill.plans.content import (
    ITEM_KEY,
    filter_known_items,
    extract_page_views,
    tag_links,
)
from reachmill.settings import DEFAULTS, Settings
from reachmill.sources.tables import SourceLike, Sources
from reachmill.sources.workspace import materialize


def tag_reach(
    spark: SparkSession, source: SourceLike, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute exact distinct reader and view counts per tag, across all items with that tag.

    Readers are counted with bitmaps, one per block of 64 consecutive user IDs. Views are
    partitioned by block with their item's tags in a single array, whose size is bounded by the
    lookup table, and are exploded by tag only after the shuffle.
    """
    sources = Sources.of(spark, source)
    tag_names = get_lookup_dimension(sources["lookups"], "mesh", "term_id", "tag_name")
    links = tag_links(sources["content_terms"]).join(tag_names, "term_id", "left_semi")
    all_item_tags = links.groupBy(*ITEM_KEY).agg(
        F.expr("collect_set(term_id) AS terms")
    )
    item_tags = materialize(filter_known_items(all_item_tags, sources["content_items"]))
    reach = compute_reach_by_tag(
        extract_page_views(sources["user_activities"], settings.all_types), item_tags
    )
    return (
        item_tags.selectExpr("explode(terms) AS term_id")
        .groupBy("term_id")
        .agg(F.expr("count(*) AS tagged_items"))
        .join(tag_names, "term_id")
        .join(reach, "term_id", "left")
        .fillna(0, ["readers", "views"])
        .select("term_id", "tag_name", "tagged_items", "readers", "views")
    )


def compute_reach_by_tag(views: DataFrame, item_tags: DataFrame) -> DataFrame:
    """Count ``readers`` and ``views`` per ``term_id``.

    ``item_tags`` should be materialized and hold each item's distinct ``terms``.
    """
    spark = views.sparkSession
    num_views = views.count()
    tags_per_item = item_tags.selectExpr("ceil(avg(size(terms)))").first()[0] or 0
    block = F.shiftright("uid", 6)
    hot_items = detect_hot_keys(views, ITEM_KEY)
    hot_blocks = detect_hot_keys(views.withColumn("block", block), "block")
    tagged_views = join_skewed(
        views,
        item_tags,
        ITEM_KEY,
        hot=hot_items,
        by="uid",
        tasks=estimate_num_tasks(spark, num_views),
    )
    # Salt hot blocks. An extra shuffle merges their partial aggregates, each with one row per tag.
    salt_cols = (
        [] if hot_blocks is None else [salt(hot_blocks, *ITEM_KEY, "occurred_at")]
    )
    return (
        tagged_views.withColumn("block", block)
        .repartition(
            estimate_num_tasks(spark, num_views * tags_per_item), "block", *salt_cols
        )
        .withColumn("term_id", F.explode("terms"))
        .groupBy("term_id", "block")
        .agg(
            F.expr("bit_or(shiftleft(1L, CAST(uid & 63 AS int))) AS users"),
            F.expr("count(*) AS views"),
        )
        .groupBy("term_id")
        .agg(F.expr("sum(bit_count(users)) AS readers"), F.expr("sum(views) AS views"))
    )


def tag_communities(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Cluster tags into communities by how often they co-occur on the same item.

    ``strength`` is a tag's co-occurrence count. Each community is identified by its lowest tag ID.
    """
    tags = detect_communities(
        tag_links(Sources.of(spark, source)["content_terms"]), "term_id", ITEM_KEY
    )
    communities = tags.groupBy("community").agg(
        F.expr("min(term_id) AS community_id"), F.expr("count(*) AS community_size")
    )
    return join_skewed(tags, communities, "community").drop("community")
