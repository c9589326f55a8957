"""Test key filtering: range pushdown, Bloom filters, clustered files and history scan cost."""

import random
from itertools import pairwise

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from reachmill import Sources, analytics, jobs
from reachmill.jobs.extracts import land
from reachmill.operators import narrowing
from reachmill.operators.key_ranges import KeyRange, compute_key_ranges
from reachmill.operators.narrowing import Keys, filter_by_keys
from reachmill.sources.workspace import materialize
from reachmill.sqlspec import load_statement
from tests.support import (
    add_parquet_file,
    assert_matches_sql,
    rows,
    table,
    write_sources,
)


def corrupt_parquet_pages(path) -> None:
    """Zero out a Parquet file's pages so that a scan succeeds only if it skips the file."""
    content = path.read_bytes()
    data_size = len(content) - 12 - pq.read_metadata(path).serialized_size
    path.write_bytes(content[:4] + bytes(data_size) + content[4 + data_size :])


def with_row_counter(df):
    """Return a DataFrame with the same rows and an accumulator that counts the rows read."""
    counter = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            counter.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), counter


def test_integer_ranges_exclude_gaps(spark):
    bounds = [
        (-(2**63),) * 2,
        (10**12, 10**12 + 999),
        (10**12 + 10**6,) * 2,
        (2**63 - 1,) * 2,
    ]
    keys_df = table(
        spark,
        "k bigint",
        [(None,), *((k,) for a, b in bounds for k in range(a, b + 1))],
    )
    assert compute_key_ranges(keys_df, 32) == [
        (low, high, high - low + 1) for low, high in bounds
    ]
    assert compute_key_ranges(keys_df.limit(0), 32) == []


def test_dense_keys_with_known_range_are_not_scanned(spark):
    unreadable_df = spark.range(9).selectExpr("bigint(raise_error('read')) AS k")
    assert compute_key_ranges(unreadable_df, 32, KeyRange(1, 100, 60)) == [(1, 100, 60)]


@pytest.mark.parametrize("most", [1, 5, 300])
@pytest.mark.parametrize("kind", ["bigint", "string"])
def test_ranges_respect_limit_are_disjoint_and_cover_all_keys(spark, kind, most):
    rng = random.Random(most)
    int_keys = [
        rng.choice((-1, 1)) * int(1.5 ** rng.uniform(0, 100)) for _ in range(2_000)
    ]
    string_keys = [
        "".join(rng.choices("aB%é￿🩺", k=rng.randrange(7))) for _ in range(2_000)
    ]
    keys = int_keys if kind == "bigint" else string_keys
    ranges = compute_key_ranges(table(spark, f"k {kind}", zip(keys)), most)
    assert len(ranges) <= most and all(
        prev.high < curr.low for prev, curr in pairwise(ranges)
    )
    assert all(
        sum(low <= key <= high for key in keys) == count for low, high, count in ranges
    )
    assert sum(key_range.rows for key_range in ranges) == len(keys)


@pytest.mark.usefixtures("no_broadcasts")
@pytest.mark.parametrize("key", ["md5(string(id))", "IF(id = 0, 1e18, id)::bigint"])
def test_unmatched_rows_are_filtered_before_any_shuffle(spark, key):
    events_df = spark.range(0, 200_000, numPartitions=5).selectExpr(
        f"{key} AS key", "id"
    )
    events_df = events_df.withColumn("read_by", F.spark_partition_id())
    keys = Keys(materialize(events_df.where("id % 50 = 0").select("key")))
    filtered_df = filter_by_keys(events_df, keys, exact=False).withColumn(
        "kept_by", F.spark_partition_id()
    )
    actual = rows(filtered_df, "id", "read_by", "kept_by")
    assert {event_id for event_id, _, _ in actual} >= set(range(0, 200_000, 50))
    assert len(actual) < 4_000 + 200_000 / 100 and all(
        in_partition == out_partition for _, in_partition, out_partition in actual
    )
    assert rows(filter_by_keys(events_df, keys), "id") == list(
        zip(range(0, 200_000, 50))
    )


@pytest.mark.usefixtures("no_broadcasts")
@pytest.mark.parametrize("most_blocks", [1, 4, 1_000])
def test_filter_with_mismatched_key_types_matches_semi_join(
    spark, monkeypatch, most_blocks
):
    monkeypatch.setattr(narrowing, "MOST_BLOCKS", most_blocks)
    events_df = spark.range(3_000).selectExpr(
        "nullif(id % 700, 5) AS a", "string(id % 3) AS b", "id"
    )
    keys_df = spark.range(300).selectExpr(
        "int(nullif(id % 200 * 3, 9)) AS a", "string(id % 2) AS b"
    )
    assert rows(filter_by_keys(events_df, Keys(keys_df))) == rows(
        events_df.join(keys_df, ["a", "b"], "left_semi")
    )


def test_small_input_is_filtered_by_dense_range_without_scanning_keys(spark):
    events_df = spark.range(100).toDF("k")
    key_range = KeyRange(10, 60, 26)
    unreadable_df = spark.range(2).selectExpr("bigint(raise_error('read')) AS k")
    assert rows(
        filter_by_keys(events_df, Keys(unreadable_df, key_range), exact=False)
    ) == list(zip(range(10, 61)))
    even_keys_df, endpoints_df = (
        spark.range(10, 61, step).toDF("k") for step in (2, 50)
    )
    assert rows(filter_by_keys(events_df, Keys(even_keys_df, key_range))) == rows(
        even_keys_df
    )
    assert rows(
        filter_by_keys(events_df, Keys(endpoints_df, KeyRange(10, 60, 2)), exact=False)
    ) == rows(endpoints_df)


@pytest.mark.parametrize("key", ["id", "format_string('tx-%05d', id)"])
def test_key_filter_skips_most_files_of_landed_table(spark, configure, tmp_path, key):
    configure("spark.sql.shuffle.partitions", 20)
    ids_df = spark.range(0, 20_000, numPartitions=20).selectExpr(
        "id * 7919 % 20000 AS id"
    )
    source_df, rows_read = with_row_counter(ids_df.selectExpr(f"{key} AS key", "id"))
    landed_df, row_count = land(source_df, f"{tmp_path}/landed", key="key")
    assert row_count == rows_read.value == 20_000

    target_ids = [17, *range(9_000, 9_300)]
    copy_dir = tmp_path / "copies"
    corrupted_count = 0
    copy_dir.mkdir()
    for file in (tmp_path / "landed").glob("part-*"):
        (copy_dir / file.name).write_bytes(file.read_bytes())
        if not set(target_ids) & set(pq.read_table(file)["id"].to_pylist()):
            corrupt_parquet_pages(copy_dir / file.name)
            corrupted_count += 1
    keys = Keys(
        materialize(landed_df.where(F.col("id").isin(target_ids)).select("key"))
    )
    assert rows(filter_by_keys(spark.read.parquet(str(copy_dir)), keys), "id") == list(
        zip(target_ids)
    )
    assert corrupted_count >= 17
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        spark.read.parquet(str(copy_dir)).collect()


def test_land_splits_hot_key_across_files(spark, configure, tmp_path):
    configure("spark.sql.shuffle.partitions", 10)
    land(
        spark.range(10_000).selectExpr("least(id, 1000) AS key"),
        str(tmp_path),
        key="key",
    )
    assert (
        max(pq.read_metadata(file).num_rows for file in tmp_path.glob("part-*")) < 2_000
    )


@pytest.fixture(scope="module")
def with_history(untidy_tables, tmp_path_factory):
    """Write the source tables with additional events from other periods.

    The added receipt and visit files are deliberately corrupted, so scans must skip them.
    """
    source_dir = write_sources(tmp_path_factory.mktemp("history"), **untidy_tables)

    def offset_ids(table_name: str, column: str, offset: int) -> pa.Table:
        events = untidy_tables[table_name]
        column_index = events.column_names.index(column)
        return events.set_column(column_index, column, pc.add(events[column], offset))

    for offset in (-(10**15), 10**15):
        extra_messages = offset_ids("notification_temp", "id", offset)
        transaction_ids = pc.binary_join_element_wise(
            extra_messages["transaction_id"], str(offset), "/"
        )
        add_parquet_file(
            source_dir,
            "notification_temp",
            extra_messages.set_column(1, "transaction_id", transaction_ids),
        )
        for table_name, key in (
            ("notification_logs", "temp_id"),
            ("short_url_visits", "short_url_id"),
        ):
            add_parquet_file(
                source_dir, table_name, offset_ids(table_name, key, offset)
            )
            corrupt_parquet_pages(max((source_dir / f"{table_name}.parquet").iterdir()))
    return source_dir


@pytest.mark.usefixtures("small_hot_keys")
@pytest.mark.parametrize(
    "job, broadcast_limit",
    [
        (jobs.delivery_log, -1),
        (jobs.click_fact, "10m"),
        (jobs.age_report, "10m"),
        (analytics.message_outcomes, -1),
    ],
)
def test_job_scans_messages_once_and_skips_other_history(
    spark, configure, untidy, with_history, job, broadcast_limit
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    sources = Sources(spark, with_history)
    messages_df, rows_read = with_row_counter(sources["notification_temp"])
    result = job(spark, sources.replacing(notification_temp=messages_df))
    assert assert_matches_sql(result, untidy, load_statement(job.__name__)) > 0
    assert rows_read.value == sources["notification_temp"].count()
