"""Exact distinct counts of integers using bitmaps, with 64 consecutive values per word.

Spark's ``bitmap_construct_agg`` allocates 4 KB per group regardless of cardinality, and sorts its
input. A word is a plain 64-bit integer, so Spark can use hash aggregation instead.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_new_member_counts(
    df: DataFrame,
    keys: Sequence[str],
    subgroup_col: str,
    member_col: str,
    sum_cols: Sequence[str],
) -> DataFrame:
    """Return rows per key and subgroup whose ``new_members`` sum to the key's distinct count.

    Each member is counted only in the lowest subgroup that contains it. Subgroups and members can
    then be counted in one aggregation, whereas two distinct counts would expand each row into
    three. The totals of ``sum_cols`` are preserved. Rows are partitioned by key and bitmap word,
    so even a skewed key is distributed evenly.
    """
    # Put the hash first: sorting is fastest when the leading column distinguishes most rows.
    word_key = ["_hash", *keys, "_word"]
    bitmaps = (
        df.withColumn("_word", F.shiftright(member_col, 6))
        .withColumn("_hash", F.hash(*keys, "_word"))
        .repartition("_hash")
        .groupBy(*word_key, subgroup_col)
        .agg(
            F.expr(f"bit_or(shiftleft(1L, int({member_col} & 63))) AS _members"),
            *(F.sum(name).alias(name) for name in sum_cols),
        )
    )
    prior_window = (
        Window.partitionBy(*word_key)
        .orderBy(subgroup_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return bitmaps.withColumn(
        "_counted", F.bit_or("_members").over(prior_window)
    ).selectExpr(
        *keys,
        subgroup_col,
        *sum_cols,
        "nvl(bit_count(_members & ~nvl(_counted, 0L)), 0) AS new_members",
    )
