"""Reading and writing Parquet tables."""

import logging
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import lru_cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reachmill.sources.files import HadoopPath

log = logging.getLogger(__name__)


class BucketSpec(NamedTuple):
    """A bucket layout: rows are hash-partitioned on ``column``, as in a shuffle, and sorted by it."""

    column: str
    count: int


def read_parquet(spark: SparkSession, table: HadoopPath) -> DataFrame:
    """Read a Parquet table. Schema inference runs a job, so it is cached per modification time."""
    if not (modified_at := table.modified_at()):
        return spark.read.parquet(table.path)
    return spark.read.schema(_infer_schema(spark, table.path, modified_at)).parquet(
        table.path
    )


@lru_cache(maxsize=256)
def _infer_schema(spark: SparkSession, path: str, modified_at: int) -> StructType:
    return spark.read.parquet(path).schema


def write_with_counts(
    df: DataFrame,
    path: str,
    columns: Sequence[str] | None = None,
    count_conditions: Mapping[str, Column] | None = None,
    partitions: Mapping[str, Column] | None = None,
    buckets: BucketSpec | None = None,
) -> dict[str, int]:
    """Overwrite a Parquet table and count its rows in the same pass.

    Returns the total count under ``rows``, plus the matching row count under each name in
    ``count_conditions``. A condition may reference columns that ``columns`` excludes from the
    output. ``partitions`` defines additional columns to partition the table by.
    """
    if buckets:
        # Spark skips this shuffle if the input already has the same partitioning.
        df = df.repartition(buckets.count, buckets.column)
    counts = [
        F.count_if(condition).alias(name)
        for name, condition in (count_conditions or {}).items()
    ]
    observation = Observation()
    observed_df = df.observe(observation, F.expr("count(*) AS rows"), *counts)
    output_df = observed_df.select(*(columns or df.columns)).withColumns(
        dict(partitions or {})
    )
    writer = output_df.write.mode("overwrite").option(
        "partitionOverwriteMode", "static"
    )
    writer.format("parquet").partitionBy(list(partitions or ()))
    if buckets:
        with _temporary_table_name(df.sparkSession) as name:
            writer.bucketBy(buckets.count, buckets.column).sortBy(buckets.column)
            writer.saveAsTable(name, path=HadoopPath(df.sparkSession, path).qualified())
    else:
        writer.save(path)
    return observation.get


def read_bucketed(
    spark: SparkSession, path: str, schema: str, buckets: BucketSpec
) -> DataFrame:
    """Read a table written with ``buckets``, so joins on the bucket column do not shuffle it."""
    # The path is embedded in a SQL string literal, so escape quotes and backslashes.
    location = (
        HadoopPath(spark, path).qualified().replace("\\", "\\\\").replace("'", "\\'")
    )
    with _temporary_table_name(spark) as name:
        spark.sql(
            f"CREATE TABLE {name} ({schema}) USING parquet CLUSTERED BY ({buckets.column}) "
            f"SORTED BY ({buckets.column}) INTO {buckets.count} BUCKETS LOCATION '{location}'"
        )
        return spark.table(name)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique catalog table name and drop the table on exit.

    Spark only supports bucketing for catalog tables. The table is external, so dropping it leaves
    its files in place and existing plans can still read them.
    """
    name = f"reachmill_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def cluster_by_key(materialized_df: DataFrame, key: str) -> DataFrame:
    """Sort rows by ``key`` so that each output file covers a narrow key range.

    Parquet's min/max statistics then let key lookups skip other files. A hot key can span several
    files. The input must be materialized because Spark samples it before sorting.
    """
    indexed_df = materialized_df.withColumn("_row", F.monotonically_increasing_id())
    return indexed_df.orderBy(key, "_row").drop("_row")


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite a Parquet table, log its row count and return the written rows."""
    log.info("wrote %d rows to %s", write_with_counts(df, path)["rows"], path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
