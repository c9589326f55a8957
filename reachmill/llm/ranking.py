"""Global row numbering without moving all rows into a single partition."""

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reachmill.operators.rows import create_small_dataframe
from reachmill.sources.workspace import materialize


def with_rank(df: DataFrame, *order_by: Column) -> tuple[DataFrame, int]:
    """Add a consecutive 1-based ``rank`` and return the DataFrame with its row count.

    Rows are range-partitioned and sorted, then offset by the row count of preceding partitions.
    Tied rows get consecutive ranks and may span partitions, even if they are identical. The sort
    samples its input first, so ``df`` should be materialized.
    """
    row_id = F.monotonically_increasing_id()
    ordered = df.withColumn("rank", row_id).orderBy(*order_by, "rank")
    partitioned = materialize(
        ordered.withColumns({"range": F.spark_partition_id(), "rank": row_id})
    )
    # Collects only one row per sort partition.
    stats = sorted(
        partitioned.groupBy("range").agg(F.min("rank"), F.count("*")).collect()
    )
    start_ranks = list(accumulate((size for _, _, size in stats), initial=1))
    offsets = [
        (partition, start - min_id)
        for (partition, min_id, _), start in zip(stats, start_ranks)
    ]
    offsets_df = create_small_dataframe(
        df.sparkSession, offsets, "range int, shift long"
    )
    ranked = partitioned.join(F.broadcast(offsets_df), "range")
    return (
        ranked.select(*df.columns, F.expr("rank + shift AS rank")),
        start_ranks[-1] - 1,
    )
