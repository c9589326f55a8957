"""Test the audience history (SCD Type 2) built from successive snapshots."""

from datetime import date

import pytest

from reachmill import jobs
from reachmill.errors import SourceError
from reachmill.jobs.audience_history import apply_snapshot
from reachmill.sources.batches import BatchTable
from reachmill.sqlspec import load_statement
from tests.support import assert_matches_sql, rows, table

MAY, JUNE, JULY = (date(2024, month, 2) for month in (5, 6, 7))
SNAPSHOTS = {
    MAY: {1: "ENT", 2: "ENT", 3: None, 4: "ENT"},
    JUNE: {1: "ent", 3: None, 4: "ENT", 5: ""},
    JULY: {1: "ENT", 2: "ENT", 3: None, 5: None},
}


def audience(spark, specialities: dict):
    schema = "uid bigint, speciality string, usertype string, state string"
    return table(
        spark, schema, [(*user, "doctor", None) for user in specialities.items()]
    )


@pytest.fixture(scope="module")
def history(spark, tmp_path_factory):
    history_dir = tmp_path_factory.mktemp("history")
    for snapshot_date, users in SNAPSHOTS.items():
        apply_snapshot(audience(spark, users), history_dir, snapshot_date)
    return history_dir


def test_returning_user_or_reverted_value_creates_new_version(spark, history):
    versions_df = jobs.audience_versions(spark, history)
    assert rows(versions_df, "uid", "valid_from", "valid_to", "speciality") == [
        *[(1, MAY, JUNE, "ENT"), (1, JUNE, JULY, "ent"), (1, JULY, None, "ENT")],
        *[(2, MAY, JUNE, "ENT"), (2, JULY, None, "ENT")],
        *[(3, MAY, None, None), (4, MAY, JULY, "ENT")],
        *[(5, JUNE, JULY, ""), (5, JULY, None, None)],
    ]


def test_as_of_query_returns_latest_snapshot_on_or_before_date(spark, history):
    expected_by_date = {
        **SNAPSHOTS,
        date(2024, 5, 1): {},
        date(2024, 7, 1): SNAPSHOTS[JUNE],
    }
    for as_of_date, users in expected_by_date.items():
        assert rows(jobs.audience_as_of(spark, history, as_of_date)) == rows(
            audience(spark, users)
        )


def test_allows_exact_replay_but_rejects_conflicting_or_out_of_order_snapshots(
    spark, history
):
    paths_before = set(history.rglob("*"))
    apply_snapshot(audience(spark, SNAPSHOTS[JUNE]), history, JUNE)
    with pytest.raises(SourceError, match="recorded for 2024-07-02 already"):
        apply_snapshot(audience(spark, SNAPSHOTS[JUNE]), history, JULY)
    with pytest.raises(SourceError, match="older than that of 2024-07-02"):
        apply_snapshot(audience(spark, SNAPSHOTS[JUNE]), history, date(2024, 6, 3))
    assert set(history.rglob("*")) == paths_before


def test_failed_update_leaves_history_unchanged(spark, untidy, tmp_path, monkeypatch):
    rows_before = rows(jobs.record_audience(spark, untidy, tmp_path, MAY))
    original_write = BatchTable.write

    def fail_on_snapshot_write(batch_table, batch_id, df):
        if batch_table.path.endswith("/snapshots"):
            raise RuntimeError("stopped")
        original_write(batch_table, batch_id, df)

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(BatchTable, "write", fail_on_snapshot_write)
        apply_snapshot(audience(spark, {}), tmp_path, JUNE)
    assert_matches_sql(
        jobs.audience_as_of(spark, tmp_path, JULY), untidy, load_statement("audience")
    )
    assert rows(jobs.record_audience(spark, untidy, tmp_path, JUNE)) == rows_before
