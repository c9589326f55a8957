"""Build the content catalog and derive content reads from page views.

All content types share one plan, with type-specific attributes looked up by type code.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reachmill.content_types import ContentType
from reachmill.functions.codes import translate
from reachmill.functions.text import NOT_FOUND, or_default
from reachmill.functions.times import timestamp_text
from reachmill.operators import ColumnNames
from reachmill.operators.hot_keys import Hot, detect_hot_keys
from reachmill.operators.joins import join_skewed, get_lookup_dimension
from reachmill.operators.narrowing import Keys
from reachmill.operators.rows import drop_null_rows
from reachmill.sources.schemas import get_stage_columns
from reachmill.sources.summaries import Measure, Summary
from reachmill.sources.tables import Sources

ITEM_KEY = ["content_type", "content_id"]

PRIMARY_TAG, SECONDARY_TAG = 1, 2
LIST_SEPARATOR = ", "
DESCRIPTION_LENGTH = 200

_REACH_MEASURES = {
    "reach": Measure("COUNT", "user_data_id", distinct=True),
    "popularity": Measure("COUNT", "*"),
}

ContentTypes = Sequence[ContentType]


def type_attribute(types: ContentTypes, attribute: str) -> Column:
    """Look up an attribute of the row's content type, returning null if it is not set."""
    values = {entry.code: getattr(entry, attribute) for entry in types}
    return translate(
        "content_type", {c: value for c, value in values.items() if value is not None}
    )


def filter_catalog_items(items: DataFrame, types: ContentTypes) -> DataFrame:
    """Keep non-placeholder items of the given types, regardless of date or status."""
    has_valid_id = (F.col("content_id") > 0) | ~type_attribute(
        types, "positive_ids_only"
    )
    return items.where(
        F.col("content_type").isin([entry.code for entry in types])
    ).where(has_valid_id)


def speciality_links(terms: DataFrame, lookups: DataFrame) -> DataFrame:
    """Return the item key and nullable ``speciality`` name for each link to a known speciality."""
    names = get_lookup_dimension(
        lookups, "content_specialities", "term_id", "speciality"
    )
    links = drop_null_rows(terms, *ITEM_KEY).where("bridge = 'speciality'")
    return links.join(names, "term_id").select(*ITEM_KEY, "speciality")


def collect_speciality_sets(terms: DataFrame, lookups: DataFrame) -> DataFrame:
    """Return a sorted ``specialities`` array for each item linked to a named speciality."""
    return _collect_name_sets(
        drop_null_rows(speciality_links(terms, lookups), "speciality")
    )


def tag_links(terms: DataFrame) -> DataFrame:
    """Return all links from items to primary or secondary tags, including duplicates."""
    links = terms.where(
        f"bridge = 'tag' AND tag_status IN ({PRIMARY_TAG}, {SECONDARY_TAG})"
    )
    return drop_null_rows(links, *ITEM_KEY, "term_id").select(
        *ITEM_KEY, "term_id", "tag_status"
    )


def extract_page_views(
    activities: DataFrame, types: ContentTypes, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Extract signed-in users' content page views as item key, ``uid`` and ``occurred_at``.

    Items are not checked for existence, so plans can aggregate first and validate afterwards.
    """
    codes = {entry.activity_type: entry.code for entry in types}
    views = activities.where("user_data_id != 0 AND activity_page_id IS NOT NULL")
    return views.where(F.col("activity_service_type_id").isin(list(codes))).select(
        translate("activity_service_type_id", codes)
        .cast("bigint")
        .alias("content_type"),
        F.expr("activity_page_id AS content_id"),
        F.expr("user_data_id AS uid"),
        "occurred_at",
        *extra_cols,
    )


def filter_known_items(
    df: DataFrame,
    items: DataFrame,
    hot: Hot = None,
    by: ColumnNames = (),
    tasks: int | None = None,
) -> DataFrame:
    """Keep rows whose content type and ID match an existing item."""
    return join_skewed(
        df, items.select(*ITEM_KEY), ITEM_KEY, "left_semi", hot, by, tasks
    )


def reads(
    activities: DataFrame,
    items: DataFrame,
    types: ContentTypes,
    tasks: int | None = None,
) -> DataFrame:
    """Return the page views of existing items."""
    views = extract_page_views(activities, types)
    return filter_known_items(
        views, items, detect_hot_keys(views, ITEM_KEY), ["uid", "occurred_at"], tasks
    )


def with_item_key(campaigns: DataFrame, types: ContentTypes) -> DataFrame:
    """Add the type and ID of each campaign's promoted item; at least one is null if it has none."""
    code = translate("service_name", {entry.service: entry.code for entry in types})
    content_id = F.expr("nullif(campaign_content_id, 0)")
    return campaigns.withColumns(
        {"content_type": code.cast("bigint"), "content_id": content_id}
    )


def with_specialities(
    items: DataFrame, terms: DataFrame, lookups: DataFrame, types: ContentTypes
) -> DataFrame:
    """Add distinct speciality names as a sorted, delimited string; null for items without links."""
    joined_names = F.when(
        F.size("specialities") > 0, F.array_join("specialities", LIST_SEPARATOR)
    )
    speciality_lists = _collect_name_sets(speciality_links(terms, lookups)).withColumn(
        "specialities",
        joined_names.otherwise(type_attribute(types, "unnamed_specialities")),
    )
    return items.join(speciality_lists, ITEM_KEY, "left")


def with_tags(items: DataFrame, terms: DataFrame, lookups: DataFrame) -> DataFrame:
    """Add primary and secondary tag names as sorted, delimited strings, keeping duplicates."""
    names = drop_null_rows(
        get_lookup_dimension(lookups, "mesh", "term_id", "name"), "name"
    )
    # Pre-aggregate duplicates into counts to bound each collected list by the number of tag names.
    tag_counts = (
        tag_links(terms)
        .join(names, "term_id")
        .groupBy(*ITEM_KEY, "tag_status", "name")
        .agg(F.expr("CAST(count(*) AS int) AS times"))
    )

    def concat_tags(status: int) -> Column:
        entries = (
            f"collect_list(struct(name, times)) FILTER (WHERE tag_status = {status})"
        )
        expanded = f"flatten(transform(sort_array({entries}), e -> array_repeat(e.name, e.times)))"
        return F.expr(
            f"IF(size({entries}) > 0, array_join({expanded}, '{LIST_SEPARATOR}'), NULL)"
        )

    tag_lists = tag_counts.groupBy(*ITEM_KEY).agg(
        concat_tags(PRIMARY_TAG).alias("primary_tag"),
        concat_tags(SECONDARY_TAG).alias("secondary_tag"),
    )
    return items.join(tag_lists, ITEM_KEY, "left")


def compute_reach(sources: Sources, types: ContentTypes) -> DataFrame:
    """Count exact distinct readers (``reach``) and views (``popularity``) per viewed content page.

    For a database source, the aggregation and item ID filter are pushed down to the event store,
    so no raw views are transferred.
    """
    codes = {entry.activity_type: entry.code for entry in types}
    agg_spec = Summary(
        ["activity_page_id", "activity_service_type_id"],
        _REACH_MEASURES,
        f"user_data_id <> 0 AND activity_service_type_id IN ({', '.join(map(str, codes))})",
    )
    page_keys = None
    if sources.in_database("user_activities"):
        page_keys = Keys(
            sources["content_items"].selectExpr("content_id AS activity_page_id")
        )
    return sources.summarised("user_activities", agg_spec, page_keys).select(
        translate("activity_service_type_id", codes)
        .cast("bigint")
        .alias("content_type"),
        F.expr("activity_page_id AS content_id"),
        *_REACH_MEASURES,
    )


def with_reach(items: DataFrame, reach: DataFrame) -> DataFrame:
    """Add ``reach`` and ``popularity``, defaulting to 0 for items without views."""
    return items.join(reach, ITEM_KEY, "left").fillna(0, list(_REACH_MEASURES))


def catalog(
    items: DataFrame,
    terms: DataFrame,
    lookups: DataFrame,
    reach: DataFrame,
    types: ContentTypes,
) -> DataFrame:
    """Build the content catalog, with one display-ready row per item of the given types."""
    enriched = _enrich_items(filter_catalog_items(items, types), lookups, types)
    tagged = with_tags(
        with_specialities(enriched, terms, lookups, types), terms, lookups
    )
    result = with_reach(tagged, reach).select(*get_stage_columns("content_catalog"))
    return result.fillna(NOT_FOUND)


def _collect_name_sets(links: DataFrame) -> DataFrame:
    """Collect distinct speciality names per item; the lookup table's size bounds each array."""
    return links.groupBy(*ITEM_KEY).agg(
        F.expr("sort_array(collect_set(speciality)) AS specialities")
    )


def _enrich_items(
    items: DataFrame, lookups: DataFrame, types: ContentTypes
) -> DataFrame:
    kinds = [entry.category_kind for entry in types if entry.category_kind]
    categories = lookups.where(F.col("kind").isin(kinds)).selectExpr(
        "kind AS category_kind", "id AS category_id", "name AS category_name"
    )
    category = F.when(F.isnotnull("category_kind"), F.col("category_name")).otherwise(
        F.coalesce(type_attribute(types, "category_constant"), "category_text")
    )
    excerpt = F.when(
        type_attribute(types, "has_description"),
        F.substring("body", 1, DESCRIPTION_LENGTH),
    )
    return (
        items.withColumn(
            "category_kind", type_attribute(types, "category_kind").cast("string")
        )
        .join(categories, ["category_kind", "category_id"], "left")
        .select(
            *ITEM_KEY,
            "title",
            "status",
            F.expr("content_id AS type_id"),
            type_attribute(types, "label").alias("type"),
            or_default(excerpt, "").alias("description"),
            category.alias("category_name"),
            timestamp_text("published_at").alias("publication_date"),
        )
    )
