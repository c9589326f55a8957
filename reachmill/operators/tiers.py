"""Reconcile tables held in a primary store and a fallback store that covers its missing data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reachmill.operators.hot_keys import Hot
from reachmill.operators.joins import join_skewed

# The values of a two-store table's ``store`` column.
PRIMARY, FALLBACK = "primary", "fallback"


def prefer_primary(
    df: DataFrame, key: str, is_valid: Column | None = None, hot: Hot = None
) -> DataFrame:
    """Return all primary rows, plus fallback rows for keys the primary store does not cover.

    A key is covered if the primary store has rows for it and, when ``is_valid`` is given, all of
    them satisfy that predicate.
    """
    primary = df.where(f"store = '{PRIMARY}'")
    if is_valid is None:
        covered_keys = primary.select(key).distinct()
    else:
        key_validity = primary.groupBy(key).agg(F.bool_and(is_valid).alias("intact"))
        covered_keys = key_validity.where("intact").select(key)
    fallback = df.where(f"store = '{FALLBACK}'")
    return primary.unionByName(
        join_skewed(fallback, covered_keys, key, "left_anti", hot)
    )
