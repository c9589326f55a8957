"""Per-key prefix sums that avoid shuffling all rows of a key into one partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reachmill.functions import ColumnOrName


def with_prefix_sum(
    df: DataFrame,
    keys: Sequence[str],
    slice_expr: Column,
    order_by: Sequence[ColumnOrName],
    value: Column,
) -> DataFrame:
    """Add the exclusive prefix sum (``before``) and overall sum (``total``) of ``value`` per key.

    Rows are ordered by ``slice_expr``, then ``order_by``; ties are accumulated row by row. A task
    processes one slice of a key, or that key's subtotals. Keys and slices must be non-null.
    """
    sliced = df.withColumn("slice", slice_expr)
    key_window = Window.partitionBy(*keys).orderBy("slice")
    slice_offsets = (
        sliced.groupBy(*keys, "slice")
        .agg(F.sum(value).alias("subtotal"))
        .withColumn("before", F.sum("subtotal").over(key_window) - F.col("subtotal"))
        .withColumn("total", F.sum("subtotal").over(Window.partitionBy(*keys)))
    )
    slice_window = Window.partitionBy(*keys, "slice").orderBy(*order_by)
    running_sum = F.sum(value).over(
        slice_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return sliced.join(slice_offsets, [*keys, "slice"]).select(
        *df.columns, (F.col("before") + running_sum - value).alias("before"), "total"
    )
