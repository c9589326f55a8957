"""Helpers to increase parallelism and limit task size where Spark would launch too few tasks."""

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachmill.operators.hot_keys import detect_hot_keys

# Session config key and default for the number of rows each task should sort or aggregate.
TASK_ROWS_CONF = "spark.reachmill.taskRows"
_DEFAULT_TASK_ROWS = 500_000


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Concurrently run independent steps that submit Spark jobs, and return their results in order.

    Steps inherit the caller's context variables, job group and job tags. All steps finish before
    the first failure is raised.
    """
    thread_targets = [inheritable_thread_target(spark)(step) for step in steps]
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [pool.submit(copy_context().run, target) for target in thread_targets]
    return [future.result() for future in futures]


def estimate_num_tasks(spark: SparkSession, num_rows: int) -> int:
    """Estimate the tasks needed to process ``num_rows`` rows in memory, with at least one per core.

    Spark sizes tasks by compressed bytes, a poor proxy for narrow rows or steps that fan out, and
    never launches more tasks than the session's shuffle partition count.
    """
    return max(
        -(-num_rows // _get_rows_per_task(spark)), spark.sparkContext.defaultParallelism
    )


def apply_partitioned_by_key(
    transform: Callable[..., DataFrame],
    dfs: Sequence[DataFrame],
    keys_df: DataFrame,
    num_rows: int,
) -> DataFrame:
    """Apply ``transform(*dfs)`` with a partition count that scales with the number of rows.

    ``transform`` must process each key independently. ``keys_df`` is the key column of the
    ``num_rows`` materialized rows that ``dfs`` derive from. Hot keys are transformed separately
    and not repartitioned, so their rows are reduced before any shuffle.
    """
    spark, (key,) = keys_df.sparkSession, keys_df.columns
    if num_rows <= _get_rows_per_task(spark):
        return transform(*dfs)
    is_hot = detect_hot_keys(keys_df, key)
    num_tasks = estimate_num_tasks(spark, num_rows)
    regular_dfs = dfs if is_hot is None else [df.where(~is_hot) for df in dfs]
    result = transform(*(df.repartition(num_tasks, key) for df in regular_dfs))
    return (
        result
        if is_hot is None
        else result.unionByName(transform(*(df.where(is_hot) for df in dfs)))
    )


def spread(df: DataFrame, key: str) -> DataFrame:
    """Repartition narrow rows across all cores by a nearly unique key, ahead of a fan-out join.

    Adaptive query execution sizes tasks by input bytes and would use too few. The key is hashed
    because Spark skips the shuffle if the data is already partitioned by that key.
    """
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_tasks = max(shuffle_partitions, spark.sparkContext.defaultParallelism)
    return df.repartition(num_tasks, F.xxhash64(key))


def _get_rows_per_task(spark: SparkSession) -> int:
    return int(spark.conf.get(TASK_ROWS_CONF, str(_DEFAULT_TASK_ROWS)))
