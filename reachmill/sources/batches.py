"""Plain Parquet tables partitioned by ``batch``, written by loads and streaming jobs."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reachmill.errors import OutputError
from reachmill.operators.narrowing import Keys, filter_by_keys
from reachmill.sources.files import HadoopPath
from reachmill.sources.schemas import parse_column_types, create_empty_dataframe

# Maximum write tasks per partition, unless Spark splits an oversized partition further.
_NUM_STRIPES = 16


def id_bucket(
    column: str, block_size: int = 1 << 20, num_buckets: int = 1024
) -> Column:
    """Bucket IDs in contiguous blocks so that new IDs touch only a few partitions."""
    return F.expr(f"CAST(pmod({column} div {block_size}, {num_buckets}) AS int)")


@dataclass(frozen=True)
class BatchTable:
    """A table at ``<path>/batch=<n>``, optionally subpartitioned by day or bucket (``divided_by``).

    Batch IDs start at 0. Each batch reads only earlier batches and overwrites its own directory,
    so retries are idempotent. ``lanes`` is the number of write stripes per partition. Each stripe
    may produce a file, so set it to 1 if batches touch many partitions.
    """

    spark: SparkSession
    path: str
    schema: str
    divided_by: str | None = None
    lanes: int = _NUM_STRIPES

    def write(self, batch_id: int, rows: DataFrame, rebalance: bool = True) -> None:
        """Overwrite a batch. With ``rebalance=False``, rows are written without a shuffle."""
        if HadoopPath(self.spark, f"{self.path}/batch={batch_id + 1}").exists():
            raise OutputError(
                f"{self.path} is ahead of batch {batch_id}, so progress has been lost"
            )
        columns = list(parse_column_types(self.schema))
        if self.divided_by and rebalance:
            stripe = F.pmod(F.hash(*columns), F.lit(self.lanes))
            rows = rows.withColumn("_lane", stripe).hint(
                "rebalance", self.divided_by, "_lane"
            )
        writer = rows.select(*columns).write.option("partitionOverwriteMode", "static")
        writer.parquet(f"{self.path}/batch={batch_id}", "overwrite", self.divided_by)

    def read(self, before: int | None = None) -> DataFrame:
        """Read all batches, or those with IDs below ``before``, including the ``batch`` column."""
        schema = f"{self.schema}, batch bigint"
        if before == 0 or not HadoopPath(self.spark, self.path).exists():
            return create_empty_dataframe(self.spark, schema)
        df = (
            self.spark.read.schema(schema)
            .parquet(self.path)
            .select(*parse_column_types(schema))
        )
        return df if before is None else df.where(F.col("batch") < before)

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read one existing batch without listing the files of other batches."""
        df = self.spark.read.schema(self.schema).parquet(
            f"{self.path}/batch={batch_id}"
        )
        return df.select(*parse_column_types(self.schema))

    def near(
        self, df: DataFrame, before: int, listed: DataFrame | None = None
    ) -> DataFrame:
        """Read earlier batches, pruned to the day or bucket partitions present in ``df``.

        Pass ``listed`` to reuse an existing DataFrame of the earlier batches.
        """
        if before == 0:
            return self.read(before)
        partition_values = [
            value for (value,) in df.select(self.divided_by).distinct().collect()
        ]
        history_df = self.read(before) if listed is None else listed
        return history_df.where(F.col(self.divided_by).isin(partition_values))

    def matching(
        self,
        keys: DataFrame,
        before: int,
        exact: bool = True,
        listed: DataFrame | None = None,
    ) -> DataFrame:
        """Read rows matching ``keys``, which must be materialized and include the day or bucket.

        See ``filter_by_keys`` for ``exact``, and ``near`` for ``listed``.
        """
        df = self.near(keys, before, listed)
        return filter_by_keys(df, Keys(keys), exact) if before else df
