"""Sessionization: group each user's events into sessions separated by an inactivity gap."""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from reachmill.functions.times import interval, time_bucket
from reachmill.operators.hot_keys import split_hot_keys
from reachmill.operators.parallel import estimate_num_tasks


def sessionize(
    events: DataFrame,
    key: str,
    time_col: str,
    gap: timedelta,
    summarise: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Deduplicate events and add ``started_at``, the time of the first event in their session.

    Events of hot keys are grouped into time buckets of width ``gap``, so all events in a bucket
    share a session. Only the buckets are sorted, and their count is bounded by the time range.

    ``summarise`` is applied to regular and hot keys separately, so regular keys can be aggregated
    without another shuffle. The partition count scales with the event count, so ``events`` should
    be materialized.
    """
    regular, hot = split_hot_keys(events, key)
    regular = regular.repartition(
        estimate_num_tasks(events.sparkSession, events.count()), key
    )
    sort_cols = [
        time_col,
        *(column for column in events.columns if column not in (key, time_col)),
    ]
    window = Window.partitionBy(key).orderBy(*sort_cols)
    is_duplicate = F.row_number().over(window) > F.rank().over(window)
    flagged = regular.withColumn("_is_copy", is_duplicate)
    sessionized = (
        _with_session_start(flagged, window, time_col, time_col, gap)
        .where("NOT _is_copy")
        .drop("_is_copy")
    )
    if hot is None:
        return summarise(sessionized)

    bucketed = hot.distinct().withColumn("_slot", time_bucket(time_col, gap))
    buckets = bucketed.groupBy(key, "_slot").agg(
        F.min(time_col).alias("_from"), F.max(time_col).alias("_to")
    )
    starts = _with_session_start(
        buckets, Window.partitionBy(key).orderBy("_slot"), "_from", "_to", gap
    )
    sessionized_hot = bucketed.join(starts, [key, "_slot"]).select(*sessionized.columns)
    return summarise(sessionized).unionByName(summarise(sessionized_hot))


def _with_session_start(
    spans: DataFrame, window: WindowSpec, start_col: str, end_col: str, gap: timedelta
) -> DataFrame:
    is_same_session = F.col(start_col) <= F.lag(end_col).over(window) + interval(gap)
    with_starts = spans.withColumn(
        "started_at", F.when(is_same_session, None).otherwise(F.col(start_col))
    )
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return with_starts.withColumn(
        "started_at", F.max("started_at").over(running_window)
    )
