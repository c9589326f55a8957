"""Row-level operators for filtering, replicating, unioning and deduplicating DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reachmill.functions import ColumnOrName
from reachmill.operators import ColumnNames, as_column_names
from reachmill.operators.ranks import Domain, PackedRank


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid starting Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def drop_null_rows(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any given column. Unlike ``dropna``, this allows filter pushdown."""
    return df.where(" AND ".join(f"{column} IS NOT NULL" for column in columns))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Replicate each row by the count in ``count_col``, then drop that column."""
    exploded = F.expr(f"explode(array_repeat(0, CAST({count_col} AS int)))")
    return df.withColumn(count_col, exploded).drop(count_col)


def first_per_key(
    df: DataFrame,
    keys: ColumnNames,
    order_by: Sequence[str],
    domains: Mapping[str, Domain] | None = None,
) -> DataFrame:
    """Return the first row per key by ascending ``order_by``, breaking ties on the other columns.

    Partial aggregation emits one row per key from each task, regardless of skew. No sort is needed
    if ``domains`` covers all non-key columns and their values can be packed into a single number.
    """
    keys = as_column_names(keys)
    sort_cols = [
        column
        for column in dict.fromkeys([*order_by, *df.columns])
        if column not in keys
    ]
    if domains and (rank := PackedRank.of(sort_cols, domains)):
        min_per_key = df.groupBy(*keys).agg(F.min(rank.pack()).alias("_lowest"))
        return min_per_key.select(*keys, *rank.unpack("_lowest", dict(df.dtypes)))
    min_per_key = F.expr(f"min(struct({', '.join(sort_cols)})) AS _lowest")
    return df.groupBy(*keys).agg(min_per_key).select(*keys, "_lowest.*")


def top_per_group(
    df: DataFrame, keys: ColumnNames, order_by: Sequence[ColumnOrName], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows per group, with a 1-based row number in ``place``.

    Spark also applies the limit before the shuffle, so a large group is never shuffled in full.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*as_column_names(keys)).orderBy(*order_by)
    )
    return df.withColumn("place", row_number).where(f"place <= {limit}")
