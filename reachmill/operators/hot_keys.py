"""Detection of hot keys: the few keys with too many rows for a single task.

Detection only affects how a key is processed. It never changes a result.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reachmill.functions import ColumnOrName
from reachmill.operators import ColumnNames, as_column_names

# A predicate that matches hot keys, referencing the key columns by name; None if no key is hot.
Hot = Column | None

# Session config key and default for the row count at which a key is considered hot.
HOT_KEY_ROWS_CONF = "spark.reachmill.hotKeyRows"
_DEFAULT_HOT_KEY_ROWS = 100_000

# Number of salt buckets per hot key.
NUM_SALTS = 256

# The predicate lists at most this many of the largest keys. Any other key has under 0.1% of the
# rows and is processed normally.
_MAX_HOT_KEYS = 1_000
_SAMPLES_PER_HOT_KEY = 100


def detect_hot_keys(df: DataFrame, keys: ColumnNames) -> Hot:
    """Sample ``df`` and return a predicate matching the hot keys to salt in a join.

    This costs an extra scan, so ``df`` should be a table or a filtered table. A table that is
    about to be written can be profiled during the write instead; see ``profiles``.
    """
    keys = as_column_names(keys)
    threshold = get_hot_key_threshold(df.sparkSession)
    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / threshold)
    sample = df.select(*keys).sample(fraction, seed=0)
    estimated_counts = sample.groupBy(*keys).agg(
        (F.count("*") / fraction).alias("rows")
    )
    hot_counts = estimated_counts.where(F.col("rows") >= threshold).orderBy(
        F.desc("rows"), *keys
    )
    top_counts = hot_counts.selectExpr(_key_hash_sql(keys), "rows").take(_MAX_HOT_KEYS)
    return hot_keys_from_counts(df.sparkSession, dict(top_counts), keys)


def hot_keys_from_counts(
    spark: SparkSession, counts: Mapping[int, float], keys: ColumnNames
) -> Hot:
    """Build a hot-key predicate from a mapping of each key's ``xxhash64`` to its row count."""
    threshold = get_hot_key_threshold(spark)
    hot_hashes = [
        f"{key_hash}L" for key_hash, count in counts.items() if count >= threshold
    ]
    return (
        F.expr(f"{_key_hash_sql(keys)} IN ({', '.join(hot_hashes)})")
        if hot_hashes
        else None
    )


def salt(is_hot: Hot, *by: ColumnOrName) -> Column:
    """Return a salt that distributes hot keys evenly by hashing ``by``, and is 0 for other keys."""
    bucket = F.pmod(F.hash(*by), F.lit(NUM_SALTS))
    return F.lit(0) if is_hot is None else F.when(is_hot, bucket).otherwise(0)


def split_hot_keys(
    df: DataFrame, keys: ColumnNames
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into regular-key rows and hot-key rows (None if no key is hot)."""
    is_hot = detect_hot_keys(df, keys)
    return (df, None) if is_hot is None else (df.where(~is_hot), df.where(is_hot))


def deduplicate_hot_keys(df: DataFrame, keys: ColumnNames) -> DataFrame:
    """Deduplicate the rows of hot keys, for operations whose result is unaffected by duplicates.

    Duplicates share a timestamp, so time slicing cannot distribute them. Other keys keep their
    duplicates to avoid shuffling the whole table.
    """
    regular_df, hot_df = split_hot_keys(df, keys)
    return regular_df if hot_df is None else regular_df.unionByName(hot_df.distinct())


def _key_hash_sql(keys: ColumnNames) -> str:
    return f"xxhash64({', '.join(as_column_names(keys))})"


def get_hot_key_threshold(spark: SparkSession) -> int:
    return int(spark.conf.get(HOT_KEY_ROWS_CONF, str(_DEFAULT_HOT_KEY_ROWS)))
