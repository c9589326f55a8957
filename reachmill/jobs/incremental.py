"""Update tables incrementally from the event stores, without reprocessing earlier loads.

A load contains the rows for one calendar month of ``loaded_on``. Each job uses its ``loads`` table
as a commit log, storing a digest for every processed load date, and processes any date whose digest
is not yet recorded. A date can therefore be redelivered, gain or lose rows, or arrive in parts, and
dates can arrive out of order. Identical rows are counted up to their highest count in any single
delivery.

Each load is written as one batch of the job's tables and is committed once it is in the log. A
failure before the commit leaves earlier batches unchanged, and the next run overwrites the
uncommitted batch.
"""

import logging
from collections.abc import Callable
from datetime import date
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachmill.functions.times import month_start, to_local
from reachmill.operators.changes import latest
from reachmill.operators.rows import (
    drop_null_rows,
    create_small_dataframe,
    union_by_name,
)
from reachmill.period import Month
from reachmill.settings import DEFAULTS, Settings
from reachmill.sources.batches import BatchTable, id_bucket
from reachmill.sources.schemas import SOURCE_SCHEMAS
from reachmill.sources.tables import SourceLike, Sources
from reachmill.sources.upserts import upsert
from reachmill.sources.workspace import resolve_output_folder, scratch_scope

log = logging.getLogger(__name__)

_CLICK_KEYS = ["short_url_id", "uid"]
_LAST_CLICKS_SCHEMA = """
    short_url_id bigint, uid bigint, last_clicked_at timestamp_ntz, changed_in date, bucket int"""

_PAGE_KEYS = ["activity_page_id", "activity_service_type_id"]
_READER_KEYS = [*_PAGE_KEYS, "user_data_id", "bucket"]
_PAGE_KEYS_SCHEMA = "activity_page_id bigint, activity_service_type_id bigint"
_VIEWS_SCHEMA = f"{SOURCE_SCHEMAS['user_activities']}, views bigint"
_READERS_SCHEMA = f"{_PAGE_KEYS_SCHEMA}, user_data_id bigint, first_day date, replaces date, bucket int"
_DELTAS_SCHEMA = (
    f"{_PAGE_KEYS_SCHEMA}, load_month date, new_readers bigint, views bigint"
)

# Each link or page has many users, so relatively few IDs are enough to fill a partition.
_IDS_PER_BUCKET = 4_096


class IncrementalLoad(NamedTuple):
    """Rows for a set of load dates in one month, and the earlier batches that overlap them."""

    batch: int
    rows: DataFrame
    days: list[date]
    overlapping: list[int]


def last_clicks_upsert(
    spark: SparkSession,
    source: SourceLike,
    out: str | None = None,
    last_month: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Upsert the latest click per user and link into ``<out>/last_clicks``.

    A key's timestamp only increases, and ``changed_in`` is the load month that last updated it.
    Only new or changed rows are written. ``last_month`` is the last load month to process.
    """
    base_path = f"{resolve_output_folder(spark, out)}/last_clicks"
    table = BatchTable(
        spark, f"{base_path}/clicks", _LAST_CLICKS_SCHEMA, "bucket", lanes=1
    )

    def process_load(load: IncrementalLoad) -> None:
        clicks = drop_null_rows(load.rows, *_CLICK_KEYS, "visited_at").select(
            *_CLICK_KEYS,
            to_local("visited_at", settings.utc_offset_minutes).alias(
                "last_clicked_at"
            ),
            month_start("loaded_on").alias("changed_in"),
            id_bucket("short_url_id", _IDS_PER_BUCKET).alias("bucket"),
        )
        upsert(table, load.batch, clicks, _CLICK_KEYS, _get_latest_clicks)

    num_batches = _apply_loads(
        Sources.of(spark, source),
        "short_url_visits",
        base_path,
        last_month,
        process_load,
    )
    return latest(table.read(before=num_batches), _CLICK_KEYS).drop("bucket")


def content_reach_incremental(
    spark: SparkSession,
    source: SourceLike,
    out: str | None = None,
    last_month: str | None = None,
) -> DataFrame:
    """Incrementally update each page's all-time reach and popularity in ``<out>/page_reach``.

    The ``gains`` table stores per-page deltas for each load; the result contains running totals
    for every load month in which the page was viewed. Both are exact, because known readers and
    counted views are persisted as state. ``last_month`` is the last load month to process.
    """
    base_path = f"{resolve_output_folder(spark, out)}/page_reach"
    views = BatchTable(spark, f"{base_path}/views", _VIEWS_SCHEMA)
    readers = BatchTable(
        spark, f"{base_path}/readers", _READERS_SCHEMA, "bucket", lanes=1
    )
    deltas = BatchTable(spark, f"{base_path}/gains", _DELTAS_SCHEMA)
    # File listing runs one task per bucket, so open each batch once and reuse it across loads.
    reader_batches: list[DataFrame] = []

    def process_load(load: IncrementalLoad) -> None:
        views.write(load.batch, _get_uncounted_views(load, views))
        new_views = views.read_batch(load.batch)
        if not reader_batches:
            reader_batches.append(readers.read(before=load.batch).drop("batch"))
        readers.write(
            load.batch,
            _find_first_reads(
                new_views, readers, load.batch, union_by_name(reader_batches)
            ),
        )
        reader_batches.append(readers.read_batch(load.batch))
        deltas.write(load.batch, _compute_deltas(new_views, reader_batches[-1]))

    num_batches = _apply_loads(
        Sources.of(spark, source),
        "user_activities",
        base_path,
        last_month,
        process_load,
    )
    running_window = f"OVER (PARTITION BY {', '.join(_PAGE_KEYS)} ORDER BY load_month)"
    return _sum_deltas(deltas.read(before=num_batches)).selectExpr(
        *("activity_service_type_id", "activity_page_id", "load_month", "new_readers"),
        f"sum(new_readers) {running_window} AS reach",
        f"sum(views) {running_window} AS popularity",
    )


def _apply_loads(
    sources: Sources,
    table_name: str,
    base_path: str,
    last_month: str | None,
    process_load: Callable[[IncrementalLoad], None],
) -> int:
    """Process new or changed load dates and return the total number of committed batches."""
    commit_log = BatchTable(
        sources.spark, f"{base_path}/loads", "loaded_on date, digest string"
    )
    # Both are small enough to collect: one entry per load date and delivery.
    commits = commit_log.read().collect()
    source_digests = sources.load_digests(table_name)
    committed_digests = {(day, digest) for day, digest, _ in commits}
    end_date = date.max if last_month is None else Month.parse(last_month).end
    pending_days = sorted(
        day for day, _ in source_digests.items() - committed_digests if day < end_date
    )

    batch_id = 1 + max((entry.batch for entry in commits), default=-1)
    for month, month_days in groupby(pending_days, key=Month.of):
        days = list(month_days)
        overlapping_batches = sorted(
            {entry.batch for entry in commits if entry.loaded_on in days}
        )
        df = sources[table_name].where(F.col("loaded_on").isin(days))
        with scratch_scope():
            process_load(IncrementalLoad(batch_id, df, days, overlapping_batches))
        entries = create_small_dataframe(
            sources.spark,
            [(day, source_digests[day]) for day in days],
            commit_log.schema,
        )
        # Write a single file so the commit is atomic.
        commit_log.write(batch_id, entries.coalesce(1))
        log.info("applied %d load days of %s to %s", len(days), month, base_path)
        batch_id += 1
    return batch_id


def _get_latest_clicks(clicks: DataFrame) -> DataFrame:
    # Break timestamp ties by earliest load, so a duplicate visit does not trigger an update.
    latest_expr = (
        "max(struct(last_clicked_at, -unix_date(changed_in), changed_in)) AS last"
    )
    latest_clicks = clicks.groupBy(*_CLICK_KEYS, "bucket").agg(F.expr(latest_expr))
    return latest_clicks.select(
        *_CLICK_KEYS, "last.last_clicked_at", "last.changed_in", "bucket"
    )


def _get_uncounted_views(load: IncrementalLoad, counted_views: BatchTable) -> DataFrame:
    """Return the load's views not already counted by earlier batches, with counts in ``views``."""
    incoming = (
        drop_null_rows(load.rows, *_PAGE_KEYS)
        .where("user_data_id != 0")
        .selectExpr("*", "1L AS views")
    )
    if not load.overlapping:
        return incoming
    overlaps_load = F.col("batch").isin(load.overlapping) & F.col("loaded_on").isin(
        load.days
    )
    combined = union_by_name(
        [
            incoming,
            counted_views.read()
            .where(overlaps_load)
            .withColumn("views", -F.col("views")),
        ]
    )
    return (
        combined.groupBy(*load.rows.columns)
        .agg(F.sum("views").alias("views"))
        .where("views > 0")
    )


def _find_first_reads(
    views: DataFrame, readers: BatchTable, batch_id: int, known_readers: DataFrame
) -> DataFrame:
    """Return readers who are new to a page or whose first read predates the stored one.

    ``replaces`` holds the previously stored date, if any. Incoming and existing readers are
    merged in a single aggregation, and existing readers with no new views are filtered out.
    """
    bucketed = views.withColumn(
        "bucket", id_bucket("activity_page_id", _IDS_PER_BUCKET)
    )
    incoming = bucketed.selectExpr(*_READER_KEYS, "loaded_on AS first_day")
    existing = readers.matching(
        incoming.select(*_READER_KEYS),
        before=batch_id,
        exact=False,
        listed=known_readers,
    )
    combined = union_by_name(
        [incoming, existing.selectExpr(*_READER_KEYS, "first_day AS replaces")]
    )
    min_exprs = (F.min(name).alias(name) for name in ("first_day", "replaces"))
    first_reads = combined.groupBy(*_READER_KEYS).agg(*min_exprs)
    return first_reads.where("replaces IS NULL OR first_day < replaces")


def _compute_deltas(views: DataFrame, first_reads: DataFrame) -> DataFrame:
    """Compute reader and view deltas per page and month.

    A reader whose first read is backdated is reassigned to the earlier month.
    """
    reader_deltas_expr = (
        "stack(2, first_day, 1L, replaces, -1L) AS (loaded_on, new_readers)"
    )
    deltas = [
        views.selectExpr(*_PAGE_KEYS, "loaded_on", "0L AS new_readers", "views"),
        drop_null_rows(
            first_reads.selectExpr(*_PAGE_KEYS, reader_deltas_expr, "0L AS views"),
            "loaded_on",
        ),
    ]
    return _sum_deltas(
        union_by_name(deltas).withColumn("load_month", month_start("loaded_on"))
    )


def _sum_deltas(deltas: DataFrame) -> DataFrame:
    sum_exprs = (F.sum(name).alias(name) for name in ("new_readers", "views"))
    return deltas.groupBy(*_PAGE_KEYS, "load_month").agg(*sum_exprs)
