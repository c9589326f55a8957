"""Test that incremental and streaming jobs match batch results across splits, reordering and restarts."""

from datetime import timedelta
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from reachmill import Sources, jobs, streaming
from reachmill.sources.batches import BatchTable
from reachmill.sqlspec import load_statement
from reachmill.streaming import Pace
from tests.support import add_parquet_file, assert_matches_sql, at, rows, write_sources

EVENT_TABLES = ("notification_logs", "short_url_visits", "user_activities")

STREAMS = {
    "stream_visit_landing": "stream_visit_landing",
    "stream_campaign_clicks_hourly": "stream_campaign_clicks_hourly",
    "stream_best_status": "best_receipts",
    "stream_undelivered_alerts": "stream_undelivered_alerts",
    "stream_store_outages": "stream_store_outages",
    "stream_trending_content": "stream_trending_content",
    "stream_reading_sessions": "stream_reading_sessions",
    "stream_click_to_read": "stream_click_to_read",
}


def filter_by_load_date(events, start_date: str, end_date: str):
    load_date = pc.field("loaded_on")
    return events.filter(
        (load_date >= at(start_date).date()) & (load_date <= at(end_date).date())
    )


def count_written_rows(output_dir) -> int:
    return sum(
        pq.read_metadata(file).num_rows for file in output_dir.rglob("part-*.parquet")
    )


@pytest.fixture
def stop_at_commit(monkeypatch):
    """Return a function that makes a table's next batch fail between the write and the commit."""

    def inject_failure(table_name: str) -> None:
        original_write = BatchTable.write

        def write_then_fail(batch_table, *args, **kwargs):
            original_write(batch_table, *args, **kwargs)
            if batch_table.path.endswith(f"/{table_name}"):
                monkeypatch.setattr(BatchTable, "write", original_write)
                raise RuntimeError("stopped")

        monkeypatch.setattr(BatchTable, "write", write_then_fail)

    return inject_failure


@pytest.mark.usefixtures("small_hot_keys")
@pytest.mark.parametrize("name", STREAMS)
def test_stream_matches_sql_after_restart(spark, untidy_tables, tmp_path, name):
    recent_events = {
        t: filter_by_load_date(untidy_tables[t], "2024-06-08", "2024-06-24")
        for t in EVENT_TABLES
    }
    initial_events = {
        t: events.slice(0, len(events) // 2) for t, events in recent_events.items()
    }
    sources = write_sources(tmp_path / "in", **untidy_tables | initial_events)
    job = getattr(streaming, name)
    job(spark, sources, out=tmp_path / "out")
    for t, events in recent_events.items():
        add_parquet_file(sources, t, events.slice(len(events) // 3))
    result_df = job(spark, sources, out=tmp_path / "out")
    assert assert_matches_sql(result_df, sources, load_statement(STREAMS[name])) > 0


def test_store_outages_include_late_receipts_and_out_of_order_loads(spark, tmp_path):
    def make_receipts(count, store, logged_at, loaded_on):
        return [
            {"store": store, "logged_at": logged_at, "loaded_on": loaded_on}
        ] * count

    def process_batch(receipts):
        add_parquet_file(tmp_path / "in", "notification_logs", receipts)
        hourly_df = streaming.stream_store_outages(
            spark, tmp_path / "in", tmp_path / "out"
        )
        assert_matches_sql(
            hourly_df, tmp_path / "in", load_statement("stream_store_outages")
        )
        return [row[1:] for row in rows(hourly_df)]

    assert process_batch(
        make_receipts(5, "fallback", "2024-06-01 10:15", "2024-06-01")
    ) == [(0, 5, True)]
    late_receipts = make_receipts(50, "primary", "2024-06-01 10:45", "2024-06-12")
    assert process_batch(late_receipts) == [(50, 5, False)]
    assert process_batch(make_receipts(6, "fallback", "2024-02-01", "2024-02-01"))[
        0
    ] == (0, 6, True)


@pytest.mark.parametrize(
    "name", [*STREAMS, "last_clicks_upsert", "content_reach_incremental"]
)
def test_single_row_append_has_low_write_amplification(
    spark, untidy_tables, tmp_path, name
):
    recent_events = {
        t: filter_by_load_date(untidy_tables[t], "2024-06-10", "2024-06-17")
        for t in EVENT_TABLES
    }
    sources = write_sources(tmp_path / "in", **untidy_tables | recent_events)
    output_dir = tmp_path / "out"
    job = getattr(streaming if name in STREAMS else jobs, name)
    job(spark, sources, out=output_dir)
    initial_count = count_written_rows(output_dir)

    for t, events in recent_events.items():
        row = events.drop_null().sort_by("loaded_on").to_pylist()[-1]
        add_parquet_file(
            sources, t, [row | {c: -9 for c in ("uid", "user_data_id") if c in row}]
        )
    assert_matches_sql(
        job(spark, sources, out=output_dir),
        sources,
        load_statement(STREAMS.get(name, name)),
    )
    assert count_written_rows(output_dir) - initial_count <= 20 < initial_count / 5


def test_stream_reads_single_file_table(spark, sample):
    best_status_df = streaming.stream_best_status(spark, sample)
    assert (
        assert_matches_sql(best_status_df, sample, load_statement("best_receipts")) > 0
    )


def test_partially_applied_batch_is_not_double_counted(
    spark, tmp_path, stop_at_commit, caplog
):
    caplog.set_level("INFO", "reachmill")
    view = {"activity_service_type_id": 2, "activity_page_id": 1, "user_data_id": 1}
    load_dates = ["2024-06-03", "2024-06-10", "2024-06-11"]
    sources = write_sources(
        tmp_path / "in",
        content_items=[{"content_type": 1, "content_id": 1}],
        user_activities=[
            view | {"occurred_at": "2024-06-03", "loaded_on": day} for day in load_dates
        ],
    )
    stop_at_commit("top")
    with pytest.raises(Exception, match="stopped"):
        streaming.stream_trending_content(spark, sources, tmp_path)
    assert (
        rows(streaming.stream_trending_content(spark, sources, tmp_path), "views")
        == [(2,)] * 7
    )
    assert "batch 0: 1 reads came too late" in caplog.text


def test_incomplete_visits_are_quarantined_with_reason(spark, tmp_path):
    visits = [{"short_url_id": 1}] * 2 + [
        {"short_url_id": 1, "uid": 0, "visited_at": "2024-06-01"}
    ]
    sources = write_sources(tmp_path / "in", short_url_visits=visits)
    assert streaming.stream_visit_landing(spark, sources, tmp_path).count() == 1
    reasons = rows(spark.read.parquet(f"{tmp_path}/visit_landing/quarantine"), "reason")
    assert reasons == [("no uid, no visited_at",)] * 2


def test_late_view_merges_multi_week_sessions(spark, tmp_path):
    def make_view(step):
        event_time = at("2024-05-01") + step * timedelta(minutes=30)
        page = {"activity_service_type_id": 1, "activity_page_id": step % 3}
        return page | {
            "user_data_id": 1,
            "occurred_at": event_time,
            "loaded_on": event_time.date(),
        }

    sources = write_sources(
        tmp_path, user_activities=[make_view(n) for n in range(2001) if n != 1000]
    )
    add_parquet_file(sources, "user_activities", [make_view(1000)])
    sessions_df = streaming.stream_reading_sessions(
        spark, sources, pace=Pace(files_per_batch=1)
    )
    assert rows(sessions_df) == [
        (1, make_view(0)["occurred_at"], make_view(2000)["occurred_at"], 2001, 3)
    ]


def test_alerts_fire_on_timeout_and_are_emitted_and_retracted_once(spark, tmp_path):
    def make_receipt(temp_id, status, day):
        return {
            "temp_id": temp_id,
            "status": status,
            "logged_at": day,
            "loaded_on": "2024-06-05",
        }

    def process_batch(*receipts):
        add_parquet_file(tmp_path / "in", "notification_logs", receipts)
        alerts_df = streaming.stream_undelivered_alerts(
            spark, tmp_path / "in", tmp_path / "out"
        )
        return rows(alerts_df, "temp_id")

    assert process_batch(make_receipt(1, 1, "2024-06-01")) == []
    assert process_batch(make_receipt(10**7, 1, "2024-06-02")) == [(1,)]
    overdue_delivery = make_receipt(1, 2, "2024-06-04")
    assert process_batch(overdue_delivery, make_receipt(2, 1, "2024-06-04")) == [
        (1,),
        (10**7,),
    ]
    assert process_batch(make_receipt(1, 2, "2024-06-02")) == [(10**7,)]
    earlier_send = make_receipt(10**7, 1, "2024-06-01")
    assert process_batch(earlier_send) == [(10**7,)]
    changelog_df = spark.read.parquet(f"{tmp_path}/out/undelivered/alerts")
    expected = [
        (1, 1, False),
        (2, 10**7, False),
        (3, 1, True),
        (4, 10**7, False),
        (4, 10**7, True),
    ]
    assert rows(changelog_df, "batch", "temp_id", "deleted") == expected


def test_micro_batches_do_not_leak_scratch_tables(spark, tmp_path):
    for batch_id in range(20):
        receipt = {
            "temp_id": batch_id % 7,
            "status": batch_id % 5,
            "uid": 1,
            "channel": "sms",
        }
        add_parquet_file(
            tmp_path, "notification_logs", [receipt | {"store": "primary"}]
        )
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.glob("*"))
    best_status_df = streaming.stream_best_status(
        spark, tmp_path, tmp_path, Pace(files_per_batch=1)
    )
    assert (
        assert_matches_sql(best_status_df, tmp_path, load_statement("best_receipts"))
        == 7
    )
    assert len(list(tmp_path.glob("best_status/status/batch=*"))) == 20
    assert set(checkpoint_dir.glob("*")) == paths_before


@pytest.mark.parametrize("from_files", [True, False])
@pytest.mark.parametrize(
    "name, events",
    [
        ("last_clicks_upsert", "short_url_visits"),
        ("content_reach_incremental", "user_activities"),
    ],
)
def test_applies_additional_batches_for_same_load_date(
    spark, tmp_path, name, events, from_files
):
    def make_records(*user_ids: int) -> list[dict]:
        visit = {
            "short_url_id": 1,
            "visited_at": "2024-06-01",
            "loaded_on": "2024-06-01",
        }
        view = {
            "activity_page_id": 1,
            "activity_service_type_id": 2,
            "loaded_on": "2024-06-01",
        }
        row, user_column = (
            (visit, "uid") if events == "short_url_visits" else (view, "user_data_id")
        )
        return [row | {user_column: uid} for uid in user_ids]

    for batch_id, user_ids in enumerate([(1, 1, 2), (4, 5), (1, 6), (4, 5)]):
        add_parquet_file(tmp_path / str(batch_id), events, make_records(*user_ids))
        file_sources = Sources(spark, tmp_path / str(batch_id))
        sources = (
            file_sources
            if from_files
            else Sources(spark, bound={events: file_sources[events]})
        )
        result_df = getattr(jobs, name)(spark, sources, tmp_path / "out")
    add_parquet_file(tmp_path / "all", events, make_records(1, 1, 2, 4, 5, 6))
    assert_matches_sql(result_df, tmp_path / "all", load_statement(name))

    paths_before = set(tmp_path.rglob("*"))
    getattr(jobs, name)(spark, sources, tmp_path / "out")
    assert set(tmp_path.rglob("*")) == paths_before


@pytest.mark.parametrize(
    "name, events",
    [
        ("last_clicks_upsert", "short_url_visits"),
        ("content_reach_incremental", "user_activities"),
    ],
)
def test_handles_partial_and_out_of_order_loads(
    spark, untidy_tables, tmp_path, name, events
):
    june_events = filter_by_load_date(untidy_tables[events], "2024-06-01", "2024-06-19")
    remaining_parts = [
        june_events.slice(len(june_events) // 2),
        filter_by_load_date(untidy_tables[events], "2024-06-20", "2024-06-30"),
    ]
    may_events = filter_by_load_date(untidy_tables[events], "2024-05-01", "2024-05-31")
    for parts in (
        [june_events.slice(0, len(june_events) // 2)],
        remaining_parts,
        [may_events],
    ):
        for part in parts:
            add_parquet_file(tmp_path / "in", events, part)
        result_df = getattr(jobs, name)(spark, tmp_path / "in", tmp_path / "out")
        assert assert_matches_sql(result_df, tmp_path / "in", load_statement(name)) > 0


@pytest.mark.parametrize(
    "name, events, table",
    [
        ("last_clicks_upsert", "short_url_visits", "clicks"),
        ("content_reach_incremental", "user_activities", "gains"),
    ],
)
def test_loads_are_applied_exactly_once(
    spark, untidy_tables, tmp_path, stop_at_commit, name, events, table
):
    job = getattr(jobs, name)
    output_dir = tmp_path / "out"
    all_events = filter_by_load_date(untidy_tables[events], "2023-12-01", "2024-02-29")
    sources = write_sources(tmp_path / "whole", **{events: all_events})
    initial_rows = rows(job(spark, sources, output_dir, through="2023-12"))

    # The new source excludes December, so that month's data can only come from persisted state.
    newer_sources = write_sources(
        tmp_path / "newer",
        **{events: filter_by_load_date(all_events, "2024-01-01", "2024-02-29")},
    )
    stop_at_commit(table)
    with pytest.raises(RuntimeError, match="stopped"):
        job(spark, newer_sources, output_dir)
    assert rows(job(spark, sources, output_dir, through="2023-12")) == initial_rows
    job(spark, newer_sources, output_dir)
    assert assert_matches_sql(
        job(spark, sources, output_dir), sources, load_statement(name)
    ) > len(initial_rows)


def test_load_writes_one_file_per_reader_bucket(spark, tmp_path, configure):
    # Rebalancing requires AQE. Disable coalescing so Spark does not merge these small partitions.
    configure("spark.sql.adaptive.enabled", True)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    view = {"activity_service_type_id": 2}
    views = [
        view
        | {
            "activity_page_id": page,
            "user_data_id": uid,
            "loaded_on": f"2024-0{month}-01",
        }
        for month in (1, 2, 3)
        for page in (1, 10_000)
        for uid in range(1, 1 + 50 * month)
    ]
    sources = write_sources(tmp_path / "in", user_activities=views)
    result_df = jobs.content_reach_incremental(spark, sources, tmp_path)
    assert (
        assert_matches_sql(
            result_df, sources, load_statement("content_reach_incremental")
        )
        == 6
    )
    buckets = tmp_path.glob("page_reach/readers/batch=*/bucket=*")
    assert [len(list(bucket.glob("part-*"))) for bucket in buckets] == [1] * 6
