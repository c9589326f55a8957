"""Query pushdown to event stores, using a stub that records the SQL and runs it on local files."""

import pyarrow as pa
import pytest

from reachmill import DatabaseQuery, Sources, jobs
from reachmill.operators.narrowing import Keys
from reachmill.sources.summaries import Measure, Summary
from reachmill.sqlspec import load_statement
from tests.recorder import Recorder
from tests.support import (
    add_parquet_file,
    assert_matches_sql,
    assert_same_rows,
    run_query,
    rows,
    table,
)


@pytest.fixture(autouse=True)
def separate_partitions(configure):
    configure("spark.sql.unionOutputPartitioning", False)


def test_last_clicks_aggregation_is_pushed_down(spark, untidy):
    store = Recorder(str(untidy))
    visits = DatabaseQuery(store, "SELECT * FROM short_url_visits")
    result = jobs.last_clicks(
        spark, Sources(spark, untidy, {"short_url_visits": visits})
    )
    assert (
        assert_matches_sql(result, untidy, load_statement("last_clicks"))
        == sum(store.answers)
        > 0
    )
    for sql in store.sent:
        assert "MAX(visited_at)" in sql and "GROUP BY short_url_id, uid" in sql
        assert "WHERE short_url_id IN (" in sql


@pytest.mark.parametrize("most_listed", [200_000, 10])
def test_content_reach_aggregation_is_pushed_down(spark, untidy, most_listed):
    store = Recorder(str(untidy))
    views = DatabaseQuery(
        store, "SELECT * FROM user_activities", "user_data_id", 4, most_listed
    )
    result = jobs.content_reach(
        spark, Sources(spark, untidy, {"user_activities": views})
    )
    item_count = assert_matches_sql(result, untidy, load_statement("content_reach"))
    assert (
        len(store.sent) == (4 if most_listed == 10 else 1)
        and sum(store.answers) < 2 * item_count
    )
    for sql in store.sent:
        assert "COUNT(DISTINCT user_data_id)" in sql and "user_data_id <> 0" in sql
        assert "GROUP BY activity_page_id, activity_service_type_id" in sql


@pytest.mark.parametrize(
    "job, name",
    [(jobs.content_reach, "user_activities"), (jobs.last_clicks, "short_url_visits")],
)
def test_merges_partial_aggregates_across_stores(spark, untidy, job, name):
    store = Recorder(str(untidy))
    file_sources = Sources(spark, untidy)
    queries = (f"SELECT * FROM {name} WHERE day(loaded_on) % 3 = {n}" for n in (0, 1))
    shards = [DatabaseQuery(store, sql) for sql in queries]
    shards.append(file_sources[name].where("day(loaded_on) % 3 = 2"))
    result = job(spark, file_sources.replacing(**{name: shards}))
    assert assert_matches_sql(result, untidy, load_statement(job.__name__)) > 0
    assert all("GROUP BY" in sql and "DISTINCT" not in sql for sql in store.sent)


def test_merges_distinct_count_without_other_measures(spark, untidy):
    spec = Summary(["short_url_id"], {"users": Measure("COUNT", "uid", distinct=True)})
    visits = DatabaseQuery(Recorder(str(untidy)), "SELECT * FROM short_url_visits")
    duplicated_sources = Sources(spark, bound={"short_url_visits": [visits, visits]})
    reference_sql = (
        "SELECT short_url_id, count(DISTINCT uid) FROM short_url_visits GROUP BY 1"
    )
    assert_same_rows(
        duplicated_sources.summarised("short_url_visits", spec).collect(),
        run_query(untidy, reference_sql),
    )


def test_string_keys_over_in_list_limit_use_prefix_filters(spark, tmp_path):
    edge_case_keys = ["", "отправка", "it's", "50%", "tx-7"]
    stored_keys = [
        *(f"tx-{n:07d}" for n in range(2_000_000)),
        *edge_case_keys,
        "другая",
        "500",
        "other",
    ]
    add_parquet_file(tmp_path, "messages", pa.table({"k": stored_keys}))
    recent_keys = spark.range(1_234_567, 1_444_567).selectExpr(
        "format_string('tx-%07d', id) AS k"
    )
    lookup_keys = recent_keys.union(table(spark, "k string", zip(edge_case_keys)))
    store = Recorder(str(tmp_path))
    result = DatabaseQuery(store, "SELECT k FROM messages").read(spark, lookup_keys)
    assert (
        result.join(lookup_keys, "k").count()
        == 210_005
        <= sum(store.answers)
        < 1.05 * 210_005
    )
    assert "k LIKE 'tx-1" in store.sent[0] and len(store.sent[0]) < 10_000


@pytest.mark.parametrize("most_listed", [200_000, 2])
def test_case_insensitive_store_returns_each_matching_row_once(
    spark, tmp_path, most_listed
):
    keys = [f"{prefix}{n}" for prefix in ("a", "A", "B", "b\\") for n in range(400)]
    records = [{"id": n, "transaction_id": k} for n, k in enumerate([*keys, "b1", "Z"])]
    name = "notification_temp"
    add_parquet_file(tmp_path, name, records)
    sql = f"SELECT * REPLACE (transaction_id COLLATE NOCASE AS transaction_id) FROM {name}"
    messages = DatabaseQuery(Recorder(str(tmp_path)), sql, "id", 3, most_listed)
    lookup_keys = Keys(table(spark, "transaction_id string", zip(keys)))
    result = Sources(spark, bound={name: messages}).matching(name, lookup_keys)
    assert rows(result, "transaction_id") == sorted(zip(keys))


def test_non_ascii_key_is_pushed_down_as_exact_match(spark, tmp_path):
    add_parquet_file(tmp_path, "messages", pa.table({"k": ["संदेश", "दूसरा", "other"]}))
    store = Recorder(str(tmp_path))
    lookup_keys = table(spark, "k string", [("संदेश",)])
    DatabaseQuery(store, "SELECT k FROM messages").read(spark, lookup_keys)
    assert store.answers == [1] and store.sent[0].endswith("k IN ('संदेश')")


def test_key_ranges_are_balanced_despite_outlier(spark, tmp_path):
    add_parquet_file(tmp_path, "receipts", pa.table({"k": range(100_000)}))
    store = Recorder(str(tmp_path))
    lookup_keys = table(spark, "k bigint", zip([3, *range(90_000, 94_000)]))
    result = DatabaseQuery(store, "SELECT k FROM receipts", None, 4, 100).read(
        spark, lookup_keys
    )
    assert rows(result) == rows(lookup_keys)
    assert store.answers == pytest.approx([1_000] * 4, abs=5)
