"""Source extracts: full table loads into Parquet and paginated reads for export."""

import logging
from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reachmill.functions.codes import CRM_STATUSES
from reachmill.functions.text import WHITESPACE
from reachmill.functions.times import midnight
from reachmill.operators.joins import with_lookup_names
from reachmill.operators.paging import page_after_key, page_by_offset
from reachmill.period import Month, MonthLike
from reachmill.plans.audience import PROFILE_LOOKUPS, account_types
from reachmill.sources.database import DatabaseQuery
from reachmill.sources.parquet_files import cluster_by_key, write_with_counts
from reachmill.sources.tables import SourceLike, Sources
from reachmill.sources.workspace import (
    materialize,
    resolve_output_folder,
    scratch_scope,
)

log = logging.getLogger(__name__)

BatchFunction = Callable[[pd.DataFrame], pd.DataFrame]

ACCOUNT_TYPES_SCHEMA = "uid bigint, usertype string"
CONTACTS_SCHEMA = "uid bigint, first_name string, last_name string, crmstatus string"


def land(
    df: DataFrame,
    path: str,
    schema: str | None = None,
    transform: BatchFunction | None = None,
    key: str | None = None,
) -> tuple[DataFrame, int]:
    """Overwrite the Parquet table at ``path`` and return the written data and its row count.

    ``schema`` is the target schema and defaults to that of ``df``. ``transform`` is any function
    that maps one pandas batch to another. It runs on the executors and receives Arrow-backed
    columns, so integer columns containing nulls are not coerced to floats.

    If ``key`` is set, files are clustered by that column so that key lookups can skip most of
    them. The source is still read once, and ``transform`` still processes each row once.
    """
    target_schema = df.schema if schema is None else StructType.fromDDL(schema)
    if transform is None:
        df = df.select(
            [F.col(field.name).cast(field.dataType) for field in target_schema]
        )
    else:
        df = df.mapInArrow(
            _make_batch_mapper(transform, to_arrow_schema(target_schema)), target_schema
        )
    with scratch_scope():
        output_df = df if key is None else cluster_by_key(materialize(df), key)
        row_count = write_with_counts(output_df, path)["rows"]
    log.info("landed %d rows in %s", row_count, path)
    return df.sparkSession.read.schema(target_schema).parquet(path), row_count


def database_extract(
    spark: SparkSession, source: SourceLike | DatabaseQuery, out: str | None = None
) -> DataFrame:
    """Extract each account's type to ``<out>/account_types``, clustered by ``uid``.

    ``source`` is either the account and lookup tables (in files or databases) or a single query
    that pushes the join down to the database and returns ``uid`` and ``usertype``.
    """
    if isinstance(source, DatabaseQuery):
        df = source.read(spark).where("uid > 0")
    else:
        sources = Sources.of(spark, source)
        df = account_types(sources["user_master"], sources["lookups"])
    path = f"{resolve_output_folder(spark, out)}/account_types"
    return land(df, path, ACCOUNT_TYPES_SCHEMA, key="uid")[0]


def ingest_with_transform(
    spark: SparkSession,
    source: SourceLike,
    out: str | None = None,
    transform: BatchFunction | None = None,
    schema: str = CONTACTS_SCHEMA,
    key: str | None = None,
) -> DataFrame:
    """Ingest user profiles into ``<out>/contacts``, applying ``transform`` to each pandas batch.

    The default transform trims whitespace from names and decodes the CRM status. Files are
    clustered by ``key``, which defaults to the first column of ``schema``.
    """
    users = Sources.of(spark, source)["user_data_index"].where("uid > 0")
    if transform is None:
        users = users.select("uid", "first_name", "last_name", "crmstatus")
        transform = _make_batch_cleaner()
    key = key or StructType.fromDDL(schema).names[0]
    return land(
        users, f"{resolve_output_folder(spark, out)}/contacts", schema, transform, key
    )[0]


def shortlinks_page_by_offset(
    spark: SparkSession,
    source: SourceLike,
    month: MonthLike = None,
    offset: int = 25,
    size: int = 100_000,
) -> DataFrame:
    """Return a page of short links created since the start of ``month``'s year, oldest first."""
    links = Sources.of(spark, source)["shortlink_short_urls"].withColumnRenamed(
        "id", "shorturl_id"
    )
    recent_links = links.where(
        F.col("created_at") >= midnight(Month.parse(month).year_start)
    )
    return page_by_offset(recent_links, ["created_at", "shorturl_id"], offset, size)


def users_page_after_key(
    spark: SparkSession, source: SourceLike, last_key: int = 100, size: int = 50_000
) -> DataFrame:
    """Return the page of users after ``last_key``; its highest ``uid`` is the next cursor."""
    sources = Sources.of(spark, source)
    users = sources["user_data_index"].select(
        "uid", "first_name", "last_name", "primary_specialty"
    )
    page = page_after_key(users, "uid", last_key, size)
    enriched = with_lookup_names(
        page, sources["lookups"], {"speciality": PROFILE_LOOKUPS["speciality"]}
    )
    return enriched.select("row_no", "uid", "first_name", "last_name", "speciality")


# The two functions below return closures, which Spark serializes by value. Executors therefore
# need pandas and PyArrow installed, but not this package.


def _make_batch_mapper(transform: BatchFunction, schema: pa.Schema) -> Callable:
    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            transformed = transform(batch.to_pandas(types_mapper=pd.ArrowDtype))
            yield from pa.Table.from_pandas(
                transformed, schema, preserve_index=False
            ).to_batches()

    return map_batches


def _make_batch_cleaner() -> BatchFunction:
    labels = {str(code): label for code, label in CRM_STATUSES.items()}

    def clean_batch(users: pd.DataFrame) -> pd.DataFrame:
        return users.assign(
            first_name=users["first_name"].str.strip(WHITESPACE),
            last_name=users["last_name"].str.strip(WHITESPACE),
            crmstatus=users["crmstatus"]
            .astype(pd.ArrowDtype(pa.string()))
            .replace(labels),
        )

    return clean_batch
