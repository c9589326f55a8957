"""Streaming jobs over page views."""

import logging
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reachmill.functions.times import interval, to_local, week_start
from reachmill.operators.changes import diff_snapshots, latest
from reachmill.operators.hot_keys import (
    detect_hot_keys,
    split_hot_keys,
    deduplicate_hot_keys,
)
from reachmill.operators.joins import join_skewed
from reachmill.operators.ordered import asof_join
from reachmill.operators.parallel import estimate_num_tasks
from reachmill.operators.rows import (
    drop_null_rows,
    create_small_dataframe,
    union_by_name,
    top_per_group,
)
from reachmill.operators.sessions import sessionize
from reachmill.plans import content
from reachmill.settings import DEFAULTS, Settings
from reachmill.sources.batches import BatchTable
from reachmill.sources.tables import SourceLike, Sources
from reachmill.sources.workspace import materialize, resolve_output_folder
from reachmill.streaming.runner import CATCH_UP_PACE, Pace, expand_days, is_on_time, run

log = logging.getLogger(__name__)

SESSION_GAP = timedelta(minutes=30)
VIEW_ATTRIBUTION_WINDOW = timedelta(minutes=30)

_WINDOW_KEY = ["window_start", "content_type"]
_PAGE_KEY = ["activity_service_type_id", "activity_page_id"]
_PAGE_FIELDS = "activity_service_type_id bigint, activity_page_id bigint"
_VIEWS_SCHEMA = f"uid bigint, viewed_at timestamp_ntz, {_PAGE_FIELDS}, day date"
_CLICKS_SCHEMA = "short_url_id bigint, uid bigint, clicked_at timestamp_ntz, day date"
_MATCHES_SCHEMA = f"{_CLICKS_SCHEMA}, viewed_at timestamp_ntz, {_PAGE_FIELDS}"
_SESSIONS_SCHEMA = """
    uid bigint, started_at timestamp_ntz, ended_at timestamp_ntz, views bigint,
    distinct_pages bigint, deleted boolean, day date"""
_DAILY_SCHEMA = (
    "day date, content_type bigint, content_id bigint, views bigint, late bigint"
)
_TRENDING_SCHEMA = """
    window_start date, content_type bigint, content_id bigint, views bigint, deleted boolean"""

# Primary keys of the mutable tables.
_TRENDING_KEY = ["window_start", *content.ITEM_KEY]
_SESSION_KEY = ["uid", "started_at", "ended_at"]
_CLICK_KEY = ["short_url_id", "uid", "clicked_at"]


def stream_trending_content(
    spark: SparkSession,
    source: SourceLike,
    out: str | None = None,
    size: int = 10,
    settings: Settings = DEFAULTS,
    pace: Pace = CATCH_UP_PACE,
) -> DataFrame:
    """Maintain the most viewed items per content type for each sliding seven-day window.

    Views are pre-aggregated by day, and only the daily counts are expanded to the seven windows
    containing that day. Counts never decrease, so each batch only needs to compare its own items
    with the current rankings. The number of late views is logged and stored with the counts.
    """
    sources = Sources.of(spark, source)
    folder = f"{resolve_output_folder(spark, out)}/trending"
    daily_table = BatchTable(spark, f"{folder}/daily_views", _DAILY_SCHEMA, "day")
    trending_table = BatchTable(spark, f"{folder}/top", _TRENDING_SCHEMA)
    items = sources["content_items"]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        raw_views = content.extract_page_views(
            batch_df, settings.all_types, ["loaded_on"]
        )
        views = drop_null_rows(raw_views, "occurred_at")
        num_tasks = estimate_num_tasks(spark, views.count())
        counts = materialize(
            content.filter_known_items(
                _count_daily_views(views, num_tasks), items, tasks=num_tasks
            )
        )
        daily_table.write(batch_id, counts)
        late_by_day = dict(
            counts.groupBy(F.col("day").cast("string")).sum("late").collect()
        )
        log.info(
            "batch %d: %d reads came too late to count",
            batch_id,
            sum(late_by_day.values()),
        )

        window_starts = expand_days(late_by_day, before=6)
        viewed_items = materialize(counts.select(*content.ITEM_KEY).distinct())
        counts_in_range = daily_table.read().where(
            F.col("day").isin(expand_days(window_starts, after=6))
        )
        history = materialize(
            counts_in_range.join(viewed_items, content.ITEM_KEY, "left_semi")
        )
        is_affected = F.col("window_start").isin(window_starts)
        candidates = rank_items_per_window(history, size).where(is_affected)
        previous_top = latest(
            trending_table.read(before=batch_id).where(is_affected), _TRENDING_KEY
        )
        merged = (
            union_by_name([previous_top, candidates])
            .groupBy(*_TRENDING_KEY)
            .agg(F.max("views").alias("views"))
        )
        trending_table.write(
            batch_id,
            diff_snapshots(
                previous_top, _select_top_items(merged, size), _TRENDING_KEY
            ),
        )

    run(
        sources.stream("user_activities", pace.files_per_batch),
        folder,
        process_batch,
        pace,
    )
    current_top = latest(trending_table.read(), _TRENDING_KEY)
    return _select_top_items(current_top, size).select(
        *_WINDOW_KEY, "place", "content_id", "views"
    )


def rank_items_per_window(daily_views: DataFrame, size: int) -> DataFrame:
    """Return the ``size`` most viewed items per content type and sliding seven-day window.

    The seven windows starting in the same week are summed in one aggregation, so each daily count
    is shuffled only once, by item. Skew is bounded by the number of calendar days. Totals too low
    to rank are filtered out before sorting.
    """
    daily_counts = daily_views.where("views > 0").withColumn("week", week_start("day"))
    sum_exprs = [
        f"sum(IF(datediff(day, monday) BETWEEN {n} AND {n + 6}, views, 0))"
        for n in range(7)
    ]
    num_tasks = estimate_num_tasks(daily_views.sparkSession, 2 * daily_views.count())
    totals = (
        daily_counts.repartition(num_tasks, *content.ITEM_KEY)
        .withColumn("monday", F.expr("explode(array(week, week - 7))"))
        .groupBy("monday", *content.ITEM_KEY)
        .agg(F.expr(f"array({', '.join(sum_exprs)}) AS windows"))
        .selectExpr("*", "posexplode(windows) AS (start, views)")
        .selectExpr("monday + start AS window_start", *content.ITEM_KEY, "views")
    )
    thresholds = _compute_view_thresholds(daily_counts, size)
    return _select_top_items(
        totals.join(thresholds, _WINDOW_KEY).where("views >= entry_level"), size
    )


def _count_daily_views(views: DataFrame, tasks: int) -> DataFrame:
    """Count on-time (``views``) and late (``late``) views per item and day.

    Most items have few views per day, so only hot keys are pre-aggregated before the shuffle.
    """
    on_time = is_on_time("occurred_at")
    keys = ["day", *content.ITEM_KEY]
    # Assign late views to their load date so they do not trigger recomputation of old windows.
    day = F.when(on_time, F.to_date("occurred_at")).otherwise(F.col("loaded_on"))
    indicators = {
        "views": F.when(on_time, 1).otherwise(0),
        "late": F.when(~on_time, 1).otherwise(0),
    }

    def sum_counts(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in indicators))

    regular_df, hot_df = split_hot_keys(
        views.withColumns({"day": day, **indicators}).select(*keys, *indicators), keys
    )
    parts = [regular_df] if hot_df is None else [regular_df, sum_counts(hot_df)]
    return sum_counts(union_by_name(parts).repartition(tasks, *keys))


def _select_top_items(totals: DataFrame, size: int) -> DataFrame:
    return top_per_group(totals, _WINDOW_KEY, [F.desc("views"), "content_id"], size)


def _compute_view_thresholds(daily_views: DataFrame, size: int) -> DataFrame:
    """Compute a lower bound on the views of the top ``size`` items per window and content type.

    Items are hashed into ``size`` buckets. A day's bucket maxima belong to ``size`` distinct items,
    so the smallest maximum is a lower bound for every window containing that day. The day's bound
    falls back to 1 if any bucket is empty.
    """
    by_bucket = daily_views.groupBy(
        "day", "content_type", F.pmod(F.hash("content_id"), F.lit(size))
    )
    daily_thresholds = (
        by_bucket.agg(F.expr("max(views) AS views"))
        .groupBy("day", "content_type")
        .agg(F.expr(f"IF(count(*) = {size}, min(views), 1)"))
    )
    thresholds: dict[tuple[date, int], int] = {}
    # Safe to collect: there is only one row per day and content type.
    for day, content_type, threshold in sorted(
        daily_thresholds.collect(), key=lambda row: row[2]
    ):
        thresholds |= {
            (day - timedelta(offset), content_type): threshold for offset in range(7)
        }
    schema = "window_start date, content_type bigint, entry_level bigint"
    return create_small_dataframe(
        daily_views.sparkSession, [(*k, v) for k, v in thresholds.items()], schema
    )


def stream_reading_sessions(
    spark: SparkSession,
    source: SourceLike,
    out: str | None = None,
    pace: Pace = CATCH_UP_PACE,
) -> DataFrame:
    """Maintain each user's sessions, including open ones, in ``<out>/reading/sessions``.

    A session ends after 30 minutes of inactivity. A late view can extend or merge sessions, so
    sessions near a user's new views are rebuilt from the stored views.
    """
    folder = f"{resolve_output_folder(spark, out)}/reading"
    views_table = BatchTable(spark, f"{folder}/views", _VIEWS_SCHEMA, "day")
    sessions_table = BatchTable(spark, f"{folder}/sessions", _SESSIONS_SCHEMA, "day")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        views_table.write(batch_id, batch_df)
        _rebuild_sessions(sessions_table, batch_id, views_table, batch_df)

    stream = Sources.of(spark, source).stream("user_activities", pace.files_per_batch)
    run(_get_on_time_views(stream), folder, process_batch, pace)
    return latest(sessions_table.read(), _SESSION_KEY).drop("day")


def build_sessions(views: DataFrame) -> DataFrame:
    """Aggregate views into one row per session, counting duplicate views once."""

    def aggregate_sessions(sessionized_views: DataFrame) -> DataFrame:
        return sessionized_views.groupBy("uid", "started_at").agg(
            F.expr("max(viewed_at) AS ended_at"),
            F.expr("count(*) AS views"),
            F.count_distinct(*_PAGE_KEY).alias("distinct_pages"),
        )

    return sessionize(views, "uid", "viewed_at", SESSION_GAP, aggregate_sessions)


def _rebuild_sessions(
    sessions_table: BatchTable,
    batch_id: int,
    views_table: BatchTable,
    new_views: DataFrame,
) -> None:
    """Rebuild each user's sessions within ``SESSION_GAP`` of the time range of their new views.

    Those sessions can extend arbitrarily far in either direction, so views are read for their full
    duration. Sessions are partitioned by end date, which allows older partitions to be pruned.
    """

    def get_time_ranges(
        periods: DataFrame,
    ) -> tuple[DataFrame, date | None, date | None]:
        bounds = F.min("started_at").alias("earliest"), F.max("ended_at").alias(
            "latest"
        )
        per_user = materialize(periods.groupBy("uid").agg(*bounds))
        return (
            per_user,
            *per_user.selectExpr("date(min(earliest))", "date(max(latest))").first(),
        )

    view_periods = new_views.selectExpr(
        "uid", "viewed_at AS started_at", "viewed_at AS ended_at"
    )
    user_ranges, start_date, _ = get_time_ranges(view_periods)
    if start_date is None:
        return
    gap = interval(SESSION_GAP)
    lookback_date = start_date - timedelta(days=1)
    starts_by_range_end = F.col("started_at") - gap <= F.col("latest")
    overlaps = starts_by_range_end & (F.col("ended_at") + gap >= F.col("earliest"))
    recent = sessions_table.read(before=batch_id).where(F.col("day") >= lookback_date)
    affected_sessions = latest(
        recent.join(user_ranges, "uid").where(overlaps).select(*recent.columns),
        _SESSION_KEY,
    )

    user_ranges, start_date, end_date = get_time_ranges(
        union_by_name([view_periods, affected_sessions])
    )
    views = views_table.read().where(F.col("day").between(start_date, end_date))
    hot_keys = detect_hot_keys(views, "uid")
    num_tasks = estimate_num_tasks(views.sparkSession, views.count())
    user_views = join_skewed(
        views, user_ranges, "uid", hot=hot_keys, by="viewed_at", tasks=num_tasks
    )
    views_in_range = user_views.where("viewed_at BETWEEN earliest AND latest")[
        ["uid", "viewed_at", *_PAGE_KEY]
    ]
    rebuilt_sessions = build_sessions(materialize(views_in_range)).withColumn(
        "day", F.to_date("ended_at")
    )
    sessions_table.write(
        batch_id, diff_snapshots(affected_sessions, rebuilt_sessions, _SESSION_KEY)
    )


def stream_click_to_read(
    spark: SparkSession,
    source: SourceLike,
    out: str | None = None,
    settings: Settings = DEFAULTS,
    pace: Pace = CATCH_UP_PACE,
) -> DataFrame:
    """Match each click to the user's first page view in the next 30 minutes, if any.

    Visits and views are two streams in one query, and either may lag behind the other. A click is
    written to ``<out>/click_to_read/matches`` immediately and updated when its view arrives. Each
    batch recomputes matches only for the affected users and days.
    """
    sources = Sources.of(spark, source)
    folder = f"{resolve_output_folder(spark, out)}/click_to_read"
    clicks_table = BatchTable(spark, f"{folder}/clicks", _CLICKS_SCHEMA, "day")
    views_table = BatchTable(spark, f"{folder}/views", _VIEWS_SCHEMA, "day")
    matches_table = BatchTable(spark, f"{folder}/matches", _MATCHES_SCHEMA, "day")

    def get_user_days(df: DataFrame, window_bound: Column) -> DataFrame:
        days = F.explode(F.array_compact(F.array("day", F.to_date(window_bound))))
        return materialize(df.select("uid", days.alias("day")).distinct())

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        clicks_table.write(batch_id, drop_null_rows(batch_df, "clicked_at"))
        views_table.write(batch_id, drop_null_rows(batch_df, "viewed_at"))
        affected_keys = get_user_days(
            batch_df, F.col("viewed_at") - interval(VIEW_ATTRIBUTION_WINDOW)
        )
        clicks = materialize(
            clicks_table.matching(affected_keys, before=batch_id + 1)
            .drop("batch")
            .distinct()
        )
        view_keys = get_user_days(
            clicks, F.col("clicked_at") + interval(VIEW_ATTRIBUTION_WINDOW)
        )
        views = views_table.matching(view_keys, before=batch_id + 1).drop(
            "day", "batch"
        )
        candidate_views = deduplicate_hot_keys(materialize(views), "uid")
        time_cols = ("clicked_at", "viewed_at")
        matches = asof_join(
            clicks,
            candidate_views,
            "uid",
            *time_cols,
            VIEW_ATTRIBUTION_WINDOW,
            forward=True,
        )
        previous_matches = latest(
            matches_table.matching(affected_keys, before=batch_id), _CLICK_KEY
        )
        matches_table.write(
            batch_id, diff_snapshots(previous_matches, matches, _CLICK_KEY)
        )

    visits = _get_on_time_clicks(
        sources.stream("short_url_visits", pace.files_per_batch), settings
    )
    activity = _get_on_time_views(
        sources.stream("user_activities", pace.files_per_batch)
    )
    run(union_by_name([visits, activity]), folder, process_batch, pace)
    return latest(matches_table.read(), _CLICK_KEY).drop("day")


def _get_on_time_views(activities: DataFrame) -> DataFrame:
    valid_df = (
        drop_null_rows(activities, *_PAGE_KEY)
        .where("user_data_id != 0")
        .where(is_on_time("occurred_at"))
    )
    views = valid_df.selectExpr(
        "user_data_id AS uid", "occurred_at AS viewed_at", *_PAGE_KEY
    )
    return views.withColumn("day", F.to_date("viewed_at"))


def _get_on_time_clicks(visits: DataFrame, settings: Settings) -> DataFrame:
    clicks = visits.withColumn(
        "clicked_at", to_local("visited_at", settings.utc_offset_minutes)
    )
    valid_df = (
        drop_null_rows(clicks, "short_url_id")
        .where("uid != 0")
        .where(is_on_time("clicked_at"))
    )
    return valid_df.select(
        "short_url_id", "uid", "clicked_at", F.to_date("clicked_at").alias("day")
    )
