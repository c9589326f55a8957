"""Join helpers. None forces a broadcast: Spark decides based on the size of each side."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachmill.operators import ColumnNames, as_column_names
from reachmill.operators.hot_keys import NUM_SALTS, Hot, salt


def join_skewed(
    many: DataFrame,
    few: DataFrame,
    on: ColumnNames,
    how: str = "inner",
    hot: Hot = None,
    by: ColumnNames = (),
    tasks: int | None = None,
) -> DataFrame:
    """Run an inner, left, semi or anti equi-join where ``many`` may be skewed on the join key.

    Keys matching ``hot`` are salted: their rows in ``many`` are distributed by the ``by`` columns
    (all columns by default), and only their rows in ``few`` are replicated to every salt bucket.

    Any remaining skew is left to adaptive query execution (AQE). AQE splits a partition only if
    both sides come directly from their own shuffle and nothing downstream relies on the join's
    partitioning, so an aggregation on the same key silently disables it. To prevent this, the key
    is recomputed before and after the join. A small enough side is still broadcast, at no extra
    cost.

    ``tasks`` sets the partition count of a shuffle join. AQE then neither coalesces nor splits
    the partitions, so hot keys should be detected beforehand.
    """
    on = as_column_names(on)

    def repartition_and_join(
        left: DataFrame, right: DataFrame, keys: list[str]
    ) -> DataFrame:
        if tasks is not None and not fits_broadcast(right):
            left = left.repartition(tasks, *keys)
            right = right.repartition(tasks, *keys)
        return left.join(right, keys, how)

    # Hot keys are matched by a type-dependent hash, so key types must agree on both sides.
    if hot is not None and all(
        many.schema[c].dataType == few.schema[c].dataType for c in on
    ):
        # The partition ID also distributes exact duplicates, and is stable across task retries.
        salt_cols = [*as_column_names(by or many.columns), F.spark_partition_id()]
        all_salts = F.explode(
            F.sequence(F.lit(0), F.when(hot, NUM_SALTS - 1).otherwise(0))
        )
        salted = many.withColumn("_salt", salt(hot, *salt_cols))
        return repartition_and_join(
            salted, few.withColumn("_salt", all_salts), [*on, "_salt"]
        ).drop("_salt")

    identity_expr = F.expr(f"coalesce(`{on[0]}`, `{on[0]}`)")

    def recompute_key(df: DataFrame) -> DataFrame:
        return df.withColumn(on[0], identity_expr)

    return recompute_key(
        repartition_and_join(recompute_key(many), recompute_key(few), on)
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for ``df`` is within the auto-broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()) <= threshold
    )


def get_lookup_dimension(
    lookups: DataFrame, kind: str, id_col: str, name_col: str
) -> DataFrame:
    """Extract one ``kind`` from the combined lookup table as an (ID, name) dimension."""
    dimension = lookups.where(F.col("kind") == kind)
    return dimension.selectExpr(f"id AS {id_col}", f"name AS {name_col}")


def with_lookup_names(
    df: DataFrame, lookups: DataFrame, lookup_specs: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Resolve IDs to names; ``lookup_specs`` maps each new column to its ID column and lookup kind.

    Rows with a null or unknown ID are kept with a null name. The lookups do not grow with the
    data, so they stay under the broadcast threshold and these joins need no shuffle.
    """
    for name_col, (id_col, kind) in lookup_specs.items():
        df = df.join(
            get_lookup_dimension(lookups, kind, id_col, name_col), id_col, "left"
        )
    return df
