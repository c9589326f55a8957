"""Skew-resistant window operations that never send all rows of a hot key to one task.

A window partitioned by user puts a crawler's whole history on one executor. These operators also
partition such keys by *slices* (contiguous ranges of the sort order), and handle slice boundaries
in one of two ways. When only nearby rows matter, they are replicated across the boundary.
Otherwise each slice is joined to an aggregate of the earlier slices; this costs two extra shuffles,
so it is only done for hot keys. A burst (a time slice that is itself hot) is subdivided further.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from reachmill.functions.times import (
    time_since_origin,
    interval,
    interval_sql,
    bucket_index,
)
from reachmill.operators import ColumnNames, as_column_names
from reachmill.operators.hot_keys import detect_hot_keys, split_hot_keys
from reachmill.operators.rows import union_by_name

SLICE_WIDTH = timedelta(hours=6)
_BURST_WIDTH = timedelta(seconds=1)
# Each width splits the previous one into a few hundred slices, limiting the slice count per key.
_FINER_WIDTHS = (
    timedelta(minutes=1),
    timedelta(milliseconds=250),
    timedelta(milliseconds=1),
)


def running_sum(
    df: DataFrame,
    keys: ColumnNames,
    order_by: ColumnNames,
    slice_of: Column | None,
    value: str,
) -> DataFrame:
    """Add running sums of ``value`` for each key, which must not be null.

    ``sum_before`` covers rows strictly earlier in ``order_by``, ``sum_through`` also includes the
    current row and its ties, and ``sum_total`` covers all rows of the key. ``slice_of`` must be
    non-decreasing in the sort order. If it is None, the first ``order_by`` column must be a
    timestamp, which is sliced as needed.
    """
    keys = as_column_names(keys)
    order_by = as_column_names(order_by)
    regular_df, hot_df = split_hot_keys(df, keys)
    total_sql = f"sum({value}) OVER ({_window_spec_sql(keys)}) AS sum_total"
    results = [
        _add_running_sums(
            regular_df.selectExpr("*", "0 AS _carried", total_sql),
            keys,
            order_by,
            value,
        )
    ]
    if hot_df is not None:
        results.append(
            _add_sliced_running_sums(hot_df, keys, order_by, slice_of, value)
        )
    return union_by_name(results).select(
        *df.columns, "sum_before", "sum_through", "sum_total"
    )


def trailing_sum(
    df: DataFrame,
    keys: ColumnNames,
    time_col: str,
    value: str,
    duration: timedelta,
    own_time: bool = True,
) -> DataFrame:
    """Add ``in_span``: the per-key sum of ``value`` over a trailing window of ``duration``.

    For a row at time ``t``, the window is ``(t - duration, t]``, or ``[t - duration, t)`` if
    ``own_time`` is False. It is computed as a difference of running sums, so the cost does not
    depend on the number of rows in the window.
    """
    keys = as_column_names(keys)
    regular_df, hot_df = split_hot_keys(df, keys)

    def running_sum_sql(offset: timedelta) -> str:
        upper_bound = interval_sql(
            offset if own_time else offset + timedelta(microseconds=1)
        )
        frame = f"RANGE BETWEEN UNBOUNDED PRECEDING AND {upper_bound} PRECEDING"
        return f"coalesce(sum({value}) OVER ({_window_spec_sql(keys, [time_col])} {frame}), 0)"

    results = [
        regular_df.selectExpr(
            "*",
            f"{running_sum_sql(timedelta())} - {running_sum_sql(duration)} AS in_span",
        )
    ]
    if hot_df is not None:
        # Use a single running sum: add each value at its timestamp and subtract it ``duration`` later.
        add_sql = f"{time_col}, {value}, true"
        subtract_sql = f"{time_col} + {interval_sql(duration)}, -{value}, false"
        deltas = hot_df.selectExpr(
            "*", f"stack(2, {add_sql}, {subtract_sql}) AS (_at, _change, _enters)"
        )
        summed = _add_sliced_running_sums(
            deltas, keys, ["_at"], slice_of=None, value="_change"
        )
        sum_col = "sum_through" if own_time else "sum_before"
        results.append(
            summed.where("_enters").selectExpr(*df.columns, f"{sum_col} AS in_span")
        )
    return union_by_name(results)


def with_previous_value(
    df: DataFrame, keys: ColumnNames, order_by: Sequence[str], value: Column
) -> DataFrame:
    """Add ``previous``: the ``value`` of the key's preceding row, with no lookback limit.

    ``value`` must not be null. ``order_by`` must start with a timestamp column and be unique
    within each key.
    """
    keys = as_column_names(keys)
    regular_df, hot_df = split_hot_keys(df, keys)

    def lag_over(*partition_cols: str) -> Column:
        return F.lag(value).over(Window.partitionBy(*partition_cols).orderBy(*order_by))

    results = [regular_df.withColumn("previous", lag_over(*keys))]
    if hot_df is not None:
        sliced = _with_time_slices(hot_df, keys, order_by[0])
        last_values = sliced.groupBy(*keys, "_slice").agg(
            F.max_by(value, F.struct(*order_by)).alias("_end")
        )
        prior_values = last_values.withColumn(
            "_end", F.expr(f"lag(_end) OVER ({_window_spec_sql(keys, ['_slice'])})")
        )
        previous = F.coalesce(lag_over(*keys, "_slice"), "_end").alias("previous")
        results.append(
            sliced.join(prior_values, [*keys, "_slice"]).select(*df.columns, previous)
        )
    return union_by_name(results)


def find_successors_within_gap(
    df: DataFrame,
    keys: ColumnNames,
    time_col: str,
    detail_cols: Sequence[str],
    max_gap: timedelta,
) -> DataFrame:
    """Return the rows that occur within ``max_gap`` of the previous row with the same key.

    Timestamp ties are broken by ``detail_cols``. The previous row's ``detail_cols`` are added as
    ``previous_<name>``.
    """
    timestamp = F.col("_at")
    replicated = df.withColumn("_at", time_since_origin(time_col)).select(
        "*",
        F.struct("_at", *detail_cols).alias("_event"),
        _explode_slices(timestamp, timestamp + interval(max_gap), SLICE_WIDTH),
    )
    return (
        _with_nearest_event(
            replicated, as_column_names(keys), [F.col(name) for name in detail_cols]
        )
        .where(f"_at - _nearest._at <= {interval_sql(max_gap)}")
        .where(F.col("_slice") == bucket_index(timestamp, SLICE_WIDTH))
        .selectExpr(
            *df.columns,
            *(f"_nearest.{name} AS previous_{name}" for name in detail_cols),
        )
    )


def asof_join(
    probes: DataFrame,
    events: DataFrame,
    keys: ColumnNames,
    probe_time_col: str,
    event_time_col: str,
    tolerance: timedelta,
    forward: bool = False,
) -> DataFrame:
    """Join each probe row to its key's nearest event within ``tolerance``, or to nulls if none.

    Searches backward from the probe's time unless ``forward`` is set; both bounds are inclusive.
    Timestamp ties resolve to the event that sorts lowest by the remaining columns. Probes and
    events are unioned and sorted rather than joined pairwise, so the work is linear in both.
    """
    keys = as_column_names(keys)
    detail_cols = [
        column for column in events.columns if column not in (*keys, event_time_col)
    ]
    width = max(SLICE_WIDTH, tolerance / 4)
    timestamp = F.col("_at")
    max_gap = interval(tolerance)
    match_bounds = (
        (timestamp - max_gap, timestamp)
        if forward
        else (timestamp, timestamp + max_gap)
    )
    replicated_events = events.select(
        *keys,
        time_since_origin(event_time_col).alias("_at"),
        F.struct(event_time_col, *detail_cols).alias("_event"),
    ).select("*", _explode_slices(*match_bounds, width))
    timed_probes = probes.withColumn("_at", time_since_origin(probe_time_col))
    timeline = union_by_name(
        [
            timed_probes.withColumn("_slice", bucket_index(timestamp, width)),
            replicated_events,
        ]
    )
    within_tolerance = (
        F.abs(time_since_origin(f"_nearest.{event_time_col}") - timestamp) <= max_gap
    )
    return (
        _with_nearest_event(
            timeline, keys, [F.desc_nulls_last("_event")], latest_first=forward
        )
        .where("_event IS NULL")
        .withColumn("_nearest", F.when(within_tolerance, F.col("_nearest")))
        .select(*probes.columns, "_nearest.*")
    )


def _with_nearest_event(
    df: DataFrame,
    keys: list[str],
    tiebreakers: list[Column],
    latest_first: bool = False,
) -> DataFrame:
    """Add ``_nearest``: the last non-null ``_event`` before the row within its key and ``_slice``.

    Rows are ordered by ``_at``, then ``tiebreakers``. Bursts are split into one-second buckets
    that are sorted separately, each falling back to the last event of the earlier buckets.
    """
    partition_cols = [*keys, "_slice"]
    sort_time = -F.col("_at") if latest_first else F.col("_at")
    regular_df, burst_df = split_hot_keys(df, partition_cols)

    def last_non_null_before(column: str, window: WindowSpec) -> Column:
        preceding = window.rowsBetween(Window.unboundedPreceding, -1)
        return F.last(column, ignorenulls=True).over(preceding)

    def add_window_columns(input_df: DataFrame, *partition_by: str) -> DataFrame:
        window = Window.partitionBy(*partition_by).orderBy(sort_time, *tiebreakers)
        return input_df.withColumns(
            {
                "_nearest": last_non_null_before("_event", window),
                "_place": F.row_number().over(window),
            }
        )

    results = [add_window_columns(regular_df, *partition_cols)]
    if burst_df is not None:
        # A struct join key still matches when a key column or the timestamp is null.
        bucket_key = F.struct(*partition_cols, bucket_index(sort_time, _BURST_WIDTH))
        bucketed = add_window_columns(
            burst_df.withColumn("_second", bucket_key), "_second"
        )
        last_event = F.expr("max_by(coalesce(_event, _nearest), _place) AS _end")
        last_per_bucket = bucketed.groupBy(*partition_cols, "_second").agg(last_event)
        bucket_window = Window.partitionBy(*partition_cols).orderBy("_second")
        prior_events = last_per_bucket.select(
            "_second", last_non_null_before("_end", bucket_window).alias("_carried")
        )
        joined = bucketed.join(prior_events, "_second")
        results.append(
            joined.withColumn("_nearest", F.coalesce("_nearest", "_carried"))
        )
    return union_by_name(result.select(*df.columns, "_nearest") for result in results)


def _add_running_sums(
    df: DataFrame, partition_cols: list[str], order_by: list[str], value: str
) -> DataFrame:
    window_sql = _window_spec_sql(partition_cols, order_by)
    inclusive_sum = f"_carried + sum({value}) OVER ({window_sql})"
    peer_sum = (
        f"sum({value}) OVER ({window_sql} RANGE BETWEEN CURRENT ROW AND CURRENT ROW)"
    )
    return df.selectExpr(
        "*",
        f"{inclusive_sum} - {peer_sum} AS sum_before",
        f"{inclusive_sum} AS sum_through",
    )


def _add_sliced_running_sums(
    df: DataFrame,
    keys: list[str],
    order_by: list[str],
    slice_of: Column | None,
    value: str,
) -> DataFrame:
    partition_cols = [*keys, "_slice"]
    if slice_of is None:
        sliced = _with_time_slices(df, keys, order_by[0])
    else:
        sliced = df.withColumn("_slice", slice_of)
    subtotals = sliced.groupBy(*partition_cols).agg(F.sum(value).alias("_subtotal"))
    prefix_sums = subtotals.selectExpr(
        *partition_cols,
        f"sum(_subtotal) OVER ({_window_spec_sql(keys, ['_slice'])}) - _subtotal AS _carried",
        f"sum(_subtotal) OVER ({_window_spec_sql(keys)}) AS sum_total",
    )
    return _add_running_sums(
        sliced.join(prefix_sums, partition_cols), partition_cols, order_by, value
    )


def _with_time_slices(df: DataFrame, keys: list[str], time_col: str) -> DataFrame:
    """Add ``_slice``: the start of the row's time slice, in milliseconds.

    Hot slices are subdivided repeatedly, down to one millisecond (1,000 distinct timestamps).
    """

    def slice_start(width: timedelta) -> Column:
        return bucket_index(time_since_origin(time_col), width) * (
            width // _FINER_WIDTHS[-1]
        )

    sliced = df.withColumn("_slice", slice_start(SLICE_WIDTH))
    for width in _FINER_WIDTHS:
        if (is_burst := detect_hot_keys(sliced, [*keys, "_slice"])) is None:
            break
        sliced = sliced.withColumn(
            "_slice", F.when(is_burst, slice_start(width)).otherwise(F.col("_slice"))
        )
    return sliced


def _window_spec_sql(
    partition_cols: Sequence[str], order_by: Sequence[str] = ()
) -> str:
    order_clause = f" ORDER BY {', '.join(order_by)}" if order_by else ""
    return f"PARTITION BY {', '.join(partition_cols)}{order_clause}"


def _explode_slices(start: Column, end: Column, width: timedelta) -> Column:
    slice_indices = F.sequence(bucket_index(start, width), bucket_index(end, width))
    return F.explode(slice_indices).alias("_slice")
