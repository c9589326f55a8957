"""Ingestion jobs for sources that do not yet conform to the declared schemas."""

import logging
from collections.abc import Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachmill.content_types import ContentType, NativeTable
from reachmill.errors import SourceError
from reachmill.jobs.tables import campaign_base
from reachmill.operators.rows import union_by_name
from reachmill.period import MonthLike
from reachmill.plans.content import ITEM_KEY
from reachmill.settings import DEFAULTS, Settings
from reachmill.sources.database import Database, DatabaseQuery
from reachmill.sources.parquet_files import replace_table
from reachmill.sources.tables import (
    SourceLike,
    Sources,
    conform_to_schema,
    require_columns,
    with_parsed_ids,
)
from reachmill.sources.workspace import materialize, resolve_output_folder

log = logging.getLogger(__name__)


def campaign_intake(
    spark: SparkSession,
    source: SourceLike,
    month: MonthLike = None,
    out: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Save the campaign stage from a source with string ids and return each row's outcome.

    A row is rejected as ``bad_id`` or ``bad_content_id`` if that id is not an integer. The
    remaining rows are ``kept`` in the stage or ``filtered`` by its usual rules.
    """
    sources = Sources.of(spark, source)
    raw_df = materialize(sources.as_stored("campaigns"))
    stage_df = campaign_base(
        spark, sources.replacing(campaigns=raw_df), month, out, settings
    )
    log.info("campaign intake: read %d rows, kept %d", raw_df.count(), stage_df.count())
    outcome_expr = """CASE WHEN id IS NULL THEN 'bad_id' WHEN bad_content_id THEN 'bad_content_id'
        WHEN kept THEN 'kept' ELSE 'filtered' END"""
    return (
        with_parsed_ids(raw_df.withColumn("source_id", F.col("id").cast("string")))
        .join(
            stage_df.selectExpr("campaign_id AS id", "true AS kept").distinct(),
            "id",
            "left",
        )
        .selectExpr(
            "source_id",
            "id AS campaign_id",
            "IF(bad_content_id, NULL, coalesce(campaign_content_id, 0)) AS campaign_content_id",
            f"{outcome_expr} AS outcome",
        )
    )


def content_source_import(
    spark: SparkSession,
    origin: str | Database,
    out: str | None = None,
    tags: str = "content_tags",
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Import the native content tables into ``content_items`` and ``content_terms`` in ``out``.

    ``origin`` is a folder of Parquet tables or a database. Each content type names its item table
    and speciality link table there; all types share the ``tags`` table. Returns every imported
    item with its ``speciality_links`` and ``tag_links`` counts.
    """
    out = resolve_output_folder(spark, out)
    content_types = settings.content_types
    item_dfs = [
        _own(spark, origin, entry, entry.items, "content_items")
        for entry in content_types
    ]
    link_dfs = [
        _own(spark, origin, entry, entry.specialities, "content_terms")
        for entry in content_types
    ]
    tags_df = _read_native_table(spark, origin, NativeTable(tags)).withColumn(
        "bridge", F.lit("tag")
    )
    link_dfs.append(conform_to_schema(tags_df, "content_terms"))

    items_df = replace_table(union_by_name(item_dfs), f"{out}/content_items.parquet")
    terms_df = replace_table(union_by_name(link_dfs), f"{out}/content_terms.parquet")
    _log_item_counts(items_df, content_types)
    count_exprs = {
        name: F.count_if(F.col("bridge") == name) for name in ("speciality", "tag")
    }
    counts_df = terms_df.groupBy(*ITEM_KEY).agg(
        *(n.alias(f"{name}_links") for name, n in count_exprs.items())
    )
    return items_df.join(counts_df, ITEM_KEY, "left").fillna(
        0, ["speciality_links", "tag_links"]
    )


def _own(
    spark: SparkSession,
    origin: str | Database,
    content_type: ContentType,
    native_table: NativeTable | None,
    schema_name: str,
) -> DataFrame:
    if native_table is None:
        raise SourceError(
            f"the content type {content_type.label} names no source for {schema_name}"
        )
    try:
        constants = {
            "content_type": F.lit(content_type.code),
            "bridge": F.lit("speciality"),
        }
        return conform_to_schema(
            _read_native_table(spark, origin, native_table).withColumns(constants),
            schema_name,
        )
    except SourceError as error:
        raise SourceError(f"the content type {content_type.label}: {error}") from error


def _read_native_table(
    spark: SparkSession, origin: str | Database, native_table: NativeTable
) -> DataFrame:
    """Read a native table and map its columns to their canonical names."""
    try:
        if isinstance(origin, Database):
            key_column = native_table.columns.get("content_id", "content_id")
            df = DatabaseQuery(
                origin, f"SELECT * FROM {native_table.table}", key_column
            ).read(spark)
        else:
            df = spark.read.parquet(f"{origin}/{native_table.table}.parquet")
    except (PySparkException, Py4JJavaError) as error:
        raise SourceError(f"the table {native_table.table} cannot be read") from error
    require_columns(native_table.table, df.columns, native_table.columns.values())
    return df.withColumns(
        {canonical: F.col(native) for canonical, native in native_table.columns.items()}
    )


def _log_item_counts(items_df: DataFrame, content_types: Sequence[ContentType]) -> None:
    counts = dict(items_df.groupBy("content_type").count().collect())
    for content_type in content_types:
        log.info(
            "landed %d items of %s",
            counts.get(content_type.code, 0),
            content_type.label,
        )
