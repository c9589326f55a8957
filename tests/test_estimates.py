"""Compare sketch-based estimates and samples with exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from reachmill import analytics
from reachmill.analytics.audiences import sample_control_group
from reachmill.analytics.sketches import reach_to_date
from reachmill.operators.hot_keys import HOT_KEY_ROWS_CONF
from reachmill.sqlspec import load_statement
from tests.support import sort_rows, run_query, rows, table, write_sources


def assert_close(estimates, exact):
    errors = [
        (abs(estimate - expected), expected)
        for estimate, expected in zip(estimates, exact, strict=True)
    ]
    assert all(error <= max(0.15 * expected, 5) for error, expected in errors)
    assert sum(
        error <= max(0.05 * expected, 2) for error, expected in errors
    ) >= 0.95 * len(errors)


def test_content_reach(spark, folder):
    sql = f"""
        SELECT content_type, content_id, count(*), count(DISTINCT uid)
        FROM ({load_statement("item_reads")}) GROUP BY ROLLUP (content_type, content_id)"""
    exact = sort_rows(run_query(folder, sql))
    actual = rows(analytics.approx_content_reach(spark, folder))
    assert [row[:3] for row in actual] == [row[:3] for row in exact]
    assert_close([row[3] for row in actual], [row[3] for row in exact])


def test_reach_to_date_from_saved_sketches(spark, folder, tmp_path):
    sql = f"""
        SELECT DISTINCT speciality, kind, first_day, count(*) OVER one_month,
            count(DISTINCT uid) OVER one_month,
            count(DISTINCT uid) OVER (PARTITION BY speciality, kind ORDER BY first_day)
        FROM (
            SELECT coalesce(a.speciality, 'not found') AS speciality, user_data_id AS uid,
                activity_service_type_id AS kind,
                date_trunc('month', occurred_at)::DATE AS first_day
            FROM user_activities LEFT JOIN ({load_statement("audience")}) a ON a.uid = user_data_id
        )
        WHERE uid <> 0 AND kind IS NOT NULL AND first_day IS NOT NULL
        WINDOW one_month AS (PARTITION BY speciality, kind, first_day)"""
    exact = sort_rows(run_query(folder, sql))
    actual = rows(analytics.approx_reach_to_date(spark, folder, tmp_path))
    assert [row[:4] for row in actual] == [row[:4] for row in exact]
    for column in (4, 5):
        assert_close([row[column] for row in actual], [row[column] for row in exact])

    sketches_df = spark.read.parquet(f"{tmp_path}/audience_sketches")
    assert rows(reach_to_date(sketches_df.unionByName(sketches_df))) == actual


def test_delivery_latency(spark, folder):
    sql = """
        SELECT channel, date_trunc('month', sent)::DATE, list_sort(list(epoch(delivered - sent)))
        FROM (
            SELECT channel, min(logged_at) FILTER (status = 1) AS sent,
                min(logged_at) FILTER (status = 2) AS delivered
            FROM notification_logs WHERE temp_id IS NOT NULL AND channel IS NOT NULL
            GROUP BY temp_id, channel
        )
        WHERE delivered >= sent GROUP BY ALL"""
    exact = {
        (channel, month): latencies
        for channel, month, latencies in run_query(folder, sql)
    }
    actual = rows(analytics.approx_delivery_latency(spark, folder))
    for channel, month, message_count, *quantiles in actual:
        latencies = exact.pop((channel, month))
        assert message_count == len(latencies) and set(quantiles) <= set(latencies)
        for probability, quantile in zip((0.5, 0.9, 0.99), quantiles):
            assert (
                bisect_left(latencies, quantile) / message_count <= probability + 0.005
            )
            assert (
                bisect_right(latencies, quantile) / message_count >= probability - 0.005
            )
    assert not exact


def test_finds_heavy_hitters_with_more_links_than_counters(spark, tmp_path):
    counts = {1: 30_000, 2: 500, 3: 399} | dict.fromkeys(range(10, 69_111), 1)
    links = [*Counter(counts).elements(), None]
    write_sources(tmp_path, short_url_visits=[{"short_url_id": link} for link in links])
    actual = rows(analytics.approx_heavy_links(spark, tmp_path))
    assert [(link, total) for link, _, total in actual] == [(1, 100_000), (2, 100_000)]
    assert all(abs(estimate - counts[link]) <= 100 for link, estimate, _ in actual)


@pytest.mark.usefixtures("small_hot_keys")
def test_control_group_samples_ten_percent_of_each_stratum(spark, folder):
    eligible_sql = f"""
        SELECT uid, speciality, state, count(*) OVER (PARTITION BY speciality, state)
        FROM ({load_statement("audience")}) WHERE usertype IN ('doctor', 'Medical Student')"""
    actual = rows(analytics.control_group_sample(spark, folder))
    assert [row[:4] for row in actual] == sort_rows(run_query(folder, eligible_sql))
    control_counts = Counter(row[1:3] for row in actual if row[4])
    assert all(control_counts[row[1:3]] == (row[3] + 5) // 10 for row in actual)


def test_control_group_is_deterministic_for_a_given_seed(spark, configure):
    records = [(uid, None, "North" if uid > 15 else None) for uid in range(1, 316)]
    users_df = table(spark, "uid bigint, speciality string, state string", records)

    def sample_control_uids(df, seed):
        return rows(sample_control_group(df, seed, 10).where("in_control"), "uid")

    baseline = sample_control_uids(users_df, 42)
    assert len(baseline) == 2 + 30 and baseline != sample_control_uids(users_df, 43)
    configure(HOT_KEY_ROWS_CONF, 40)
    assert sample_control_uids(users_df.repartition(5), 42) == baseline
