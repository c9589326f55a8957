"""Change data capture: diff snapshots and rebuild the current state from a changelog."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachmill.operators import ColumnNames, as_column_names


def diff_snapshots(
    old_df: DataFrame, new_df: DataFrame, keys: ColumnNames
) -> DataFrame:
    """Return the rows inserted or updated in ``new_df``, plus removed rows flagged as ``deleted``.

    Keys must be unique and non-null in both snapshots. The result has the columns of ``old_df``
    and the ``deleted`` flag.
    """
    keys = as_column_names(keys)
    row_struct = F.struct(*old_df.columns)
    joined = old_df.select(*keys, row_struct.alias("old")).join(
        new_df.select(*keys, row_struct.alias("new")), keys, "full"
    )
    changed = joined.where("NOT old <=> new").withColumn(
        "row", F.coalesce("new", "old")
    )
    return changed.selectExpr("row.*", "new IS NULL AS deleted")


def latest(history: DataFrame, keys: ColumnNames) -> DataFrame:
    """Return the latest row per key by ``batch``, omitting keys whose latest row is ``deleted``."""
    keys = as_column_names(keys)
    value_cols = [name for name in history.columns if name not in (*keys, "batch")]
    latest_df = history.groupBy(*keys).agg(
        *(F.max_by(name, "batch").alias(name) for name in value_cols)
    )
    active_df = latest_df.where("NOT deleted") if "deleted" in value_cols else latest_df
    return active_df.select(*history.drop("batch", "deleted").columns)
