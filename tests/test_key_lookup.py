"""Test executor-side database lookups for large, sparse key sets, using stubs that record queries."""

import json
from hashlib import md5

import pyarrow as pa
import pytest

from reachmill import Client, DatabaseQuery, Sources, jobs
from reachmill.sqlspec import load_statement
from tests import recording_client
from tests.recorder import Recorder
from tests.support import (
    add_parquet_file,
    assert_matches_sql,
    at,
    sort_rows,
    rows,
    table,
)


@pytest.fixture(scope="module", autouse=True)
def client_on_executors(spark):
    spark.sparkContext.addPyFile(recording_client.__file__)


def store(data_dir, log_dir, paramstyle="qmark", in_utc=False, **options) -> Recorder:
    client_args = {
        "folder": str(data_dir),
        "log": str(log_dir),
        "style": paramstyle,
        "in_utc": in_utc,
    }
    return Recorder(
        str(data_dir), client=Client("recording_client", client_args), **options
    )


def read_fetch_queries(log_dir) -> list[dict]:
    lines = (
        line
        for path in log_dir.glob("*.jsonl")
        for line in path.read_text().splitlines()
    )
    return [
        entry for entry in map(json.loads, lines) if entry["sql"].startswith("SELECT *")
    ]


def test_random_keys_over_in_list_limit_fetch_only_matching_rows(spark, tmp_path):
    stored_keys = [md5(str(n).encode()).hexdigest() for n in range(200_000, 230_000)]
    add_parquet_file(tmp_path, "messages", pa.table({"k": stored_keys}))
    keys_df = spark.range(210_000).selectExpr("md5(string(id)) AS k")
    source = DatabaseQuery(
        store(tmp_path, tmp_path), "SELECT k FROM messages", partitions=4
    )
    assert rows(source.read(spark, keys_df)) == sorted(zip(stored_keys[:10_000]))
    query_log = read_fetch_queries(tmp_path)
    assert sum(entry["rows"] for entry in query_log) == 10_000
    assert sum(entry["keys"] for entry in query_log) == 210_000
    assert max(entry["keys"] for entry in query_log) <= 1_000
    assert len({entry["link"] for entry in query_log}) == 4


def test_hot_key_is_fetched_in_chunks_across_all_tasks(spark, tmp_path):
    records = [("hot" if 3_000 <= n < 6_000 else f"k{n % 50}", n) for n in range(9_000)]
    records += [
        ("hot", None),
        ("hot", -(2**63)),
        ("hot", 2**63 - 1),
        ("k1", 1),
        (None, 5),
    ]
    add_parquet_file(tmp_path, "messages", pa.table(list(zip(*records)), ["k", "id"]))
    database = store(tmp_path, tmp_path, fetch_size=200)
    source = DatabaseQuery(database, "SELECT * FROM messages", "id", 4, most_listed=1)
    result_df = source.read(spark, table(spark, "k string", zip(["hot", "k1", "k2"])))
    expected = sort_rows(
        record for record in records if record[0] in ("hot", "k1", "k2")
    )
    assert rows(result_df) == expected
    query_log = read_fetch_queries(tmp_path)
    assert max(entry["rows"] for entry in query_log) <= 200
    assert len({entry["link"] for entry in query_log}) == 4

    add_parquet_file(tmp_path, "messages", pa.table({"k": ["hot"], "id": [10**9]}))
    assert rows(result_df) == sort_rows([*expected, ("hot", 10**9)])


@pytest.mark.parametrize("row_id", [7, None])
def test_unsplittable_range_returns_all_rows(spark, tmp_path, row_id):
    ids = pa.array([row_id] * 25, pa.int64())
    add_parquet_file(tmp_path, "messages", pa.table({"K": ["a"] * 25, "id": ids}))
    database = store(tmp_path, tmp_path, fetch_size=10)
    source = DatabaseQuery(database, "SELECT * FROM messages", "id", 2, most_listed=0)
    assert (
        rows(source.read(spark, table(spark, "k string", [("a",)])))
        == [("a", row_id)] * 25
    )


@pytest.mark.parametrize("style", ["qmark", "numeric", "named", "format", "pyformat"])
def test_keys_use_bind_parameters_instead_of_sql_literals(spark, tmp_path, style):
    # The SQL injection payload is synthetic test data.
    keys = ["", "it's", "50%", "a\\b", "line\nfeed", "संदेश", "x') OR ('1' = '1"]
    add_parquet_file(tmp_path, "messages", pa.table({"k": [*keys, "500", "a_b", None]}))
    sql = "SELECT k FROM messages WHERE k LIKE '%'"
    source = DatabaseQuery(
        store(tmp_path, tmp_path, style), sql, None, 1, most_listed=2
    )
    keys_df = table(spark, "k string", zip([*keys, *keys, None]))
    assert rows(source.read(spark, keys_df)) == sorted(zip(keys))
    (entry,) = read_fetch_queries(tmp_path)
    assert entry["rows"] == entry["keys"] == len(keys) and "संदेश" not in entry["sql"]


def test_case_insensitive_collation_returns_each_exact_match_once(spark, tmp_path):
    keys = [f"{prefix}{n}" for prefix in ("ab", "AB") for n in range(900)]
    add_parquet_file(tmp_path, "messages", pa.table({"k": [*keys, "Ab1"]}))
    sql = "SELECT k COLLATE NOCASE AS k FROM messages"
    source = DatabaseQuery(store(tmp_path, tmp_path), sql, None, 2, most_listed=2)
    assert rows(source.read(spark, table(spark, "k string", zip(keys)))) == sorted(
        zip(keys)
    )
    assert sum(entry["rows"] for entry in read_fetch_queries(tmp_path)) > len(keys)


@pytest.mark.parametrize("step, looked_up", [(1, 0), (97, 1_000)])
def test_integer_keys_use_lookup_only_when_sparse(spark, tmp_path, step, looked_up):
    add_parquet_file(
        tmp_path, "receipts", pa.table({"k": pa.array(range(100_000), pa.int32())})
    )
    source = DatabaseQuery(
        store(tmp_path, tmp_path), "SELECT k FROM receipts", "k", 2, 100
    )
    keys_df = table(spark, "k bigint", zip(range(0, 1_000 * step, step)))
    assert rows(source.read(spark, keys_df)) == rows(keys_df)
    assert sum(entry["rows"] for entry in read_fetch_queries(tmp_path)) == looked_up


@pytest.mark.parametrize(
    "in_utc, local", [(False, "2024-03-10 02:30"), (True, "2024-03-09 21:30")]
)
def test_timestamps_are_read_as_local_time_even_in_dst_gap(
    spark, tmp_path, in_utc, local
):
    timestamps = [at("2024-03-10 02:30"), None]
    add_parquet_file(
        tmp_path, "messages", pa.table({"k": ["a", "a"], "sent": timestamps})
    )
    database = store(tmp_path, tmp_path, in_utc=in_utc)
    source = DatabaseQuery(database, "SELECT * FROM messages", None, 1, most_listed=0)
    result_df = source.read(spark, table(spark, "k string", [("a",)]))
    assert rows(result_df, "sent") == [(None,), (at(local),)]


def test_client_receives_credentials_without_leaking_password(spark, tmp_path, explain):
    add_parquet_file(tmp_path, "messages", pa.table({"k": ["a"]}))
    # These are dummy credentials for the test.
    database = store(tmp_path, tmp_path, user="reports", password="open sesame")
    source = DatabaseQuery(database, "SELECT k FROM messages", None, 1, most_listed=0)
    result_df = source.read(spark, table(spark, "k string", [("absent",)]))
    assert rows(result_df) == [] and result_df.dtypes == [("k", "string")]
    assert [(e["user"], e["password"]) for e in read_fetch_queries(tmp_path)] == [
        ("reports", "open sesame")
    ]
    assert "sesame" not in explain(result_df) + repr(source)


@pytest.mark.parametrize(
    "job, name, key",
    [
        (jobs.resolve_messages, "notification_temp", "id"),
        (jobs.age_report, "notification_temp", None),
    ],
)
def test_jobs_match_sql_when_reading_through_client(
    spark, untidy, tmp_path, job, name, key
):
    source = DatabaseQuery(
        store(untidy, tmp_path), f"SELECT * FROM {name}", key, 2, most_listed=5
    )
    result_df = job(spark, Sources(spark, untidy, {name: source}))
    assert assert_matches_sql(result_df, untidy, load_statement(job.__name__)) > 0
    fetched_count = sum(entry["rows"] for entry in read_fetch_queries(tmp_path))
    assert 0 < fetched_count < Sources(spark, untidy)[name].count()
