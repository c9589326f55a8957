"""Reading and writing files, databases, CSV, batch tables and the shared scratch directory."""

from dataclasses import replace
from types import SimpleNamespace

import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from reachmill import Database, DatabaseQuery, Sources, jobs
from reachmill.errors import OutputError, SettingsError, SourceError
from reachmill.jobs.extracts import land
from reachmill.operators.changes import diff_snapshots, latest
from reachmill.operators.narrowing import Keys
from reachmill.operators.paging import page_by_offset
from reachmill.operators.parallel import run_concurrently
from reachmill.sources.batches import BatchTable
from reachmill.sources.csv_files import read_csv, write_csv
from reachmill.sources.upserts import upsert
from reachmill.sources.workspace import (
    IterationMaterializer,
    materialize,
    create_scratch_folder,
    scratch_scope,
)
from reachmill.sqlspec import load_statement
from tests.support import (
    add_parquet_file,
    assert_matches_sql,
    at,
    sort_rows,
    rows,
    table,
    write_sources,
)

ACCOUNTS = [
    (-1, 1),
    (0, 1),
    (1, 1),
    (2, None),
    (3, 9),
    (10**6, 1),
    (2**40, 1),
    (2**62, 1),
]


@pytest.fixture(scope="module")
def database(spark):
    """Create an embedded, in-memory Derby database that needs no server or port."""
    url = "jdbc:derby:memory:accounts;create=true"
    table(spark, "ID bigint, KIND bigint", ACCOUNTS).coalesce(1).write.jdbc(
        url, "ACCOUNTS"
    )
    return Database(url)


def test_missing_table_or_column_fails(spark, tmp_path):
    add_parquet_file(tmp_path, "user_master", pa.table({"user_master_id": [1]}))
    with pytest.raises(SourceError, match="campaigns is missing"):
        Sources(spark, tmp_path)["campaigns"]
    with pytest.raises(SourceError, match="lacks the columns master_user_type_id"):
        Sources(spark, tmp_path)["user_master"]
    with pytest.raises(SettingsError, match="campains"):
        Sources(spark, bound={"campains": spark.range(1)})


def test_reads_source_partitioned_by_load_date(spark, tmp_path):
    schema = "short_url_id bigint, uid bigint, visited_at timestamp_ntz, loaded_on date"
    visits = table(spark, schema, [(1, 2, "2024-06-01", "2024-06-02")])
    visits.write.partitionBy("loaded_on").parquet(
        f"{tmp_path}/short_url_visits.parquet"
    )
    assert rows(Sources(spark, tmp_path)["short_url_visits"]) == rows(visits)


@pytest.mark.parametrize("key, partitions", [(None, 1), ("uid", 1), ("uid", 5)])
def test_database_extract_returns_each_account_once(spark, database, key, partitions):
    sql = "SELECT id AS uid, CASE WHEN kind = 1 THEN 'doctor' END AS usertype FROM accounts"
    source = DatabaseQuery(database, sql, key, partitions)
    assert source.read(spark).rdd.getNumPartitions() == partitions
    expected = [
        (uid, "doctor" if account_type == 1 else None)
        for uid, account_type in ACCOUNTS
        if uid > 0
    ]
    assert rows(jobs.database_extract(spark, source)) == expected


def test_outlier_key_does_not_skew_jdbc_partitions(spark, database):
    keys = [(n,) for n in (*range(1, 101), 2**62, None)]
    table(spark, "N bigint", keys).coalesce(1).write.jdbc(database.url, "SPREAD")
    df = DatabaseQuery(database, "SELECT n FROM spread", "n", partitions=5).read(spark)
    partition_sizes = df.groupBy(F.spark_partition_id()).count()
    assert rows(partition_sizes, "count") == [(1,), (25,), (25,), (25,), (26,)]


def test_empty_database_result_preserves_schema(spark, database):
    sql = "SELECT id AS uid, 'x' AS usertype FROM accounts WHERE id IS NULL"
    result = jobs.database_extract(spark, DatabaseQuery(database, sql, "uid"))
    assert (
        result.dtypes == [("uid", "bigint"), ("usertype", "string")]
        and result.isEmpty()
    )


def test_extract_from_files(spark, untidy):
    assert_matches_sql(
        jobs.database_extract(spark, untidy), untidy, load_statement("account_types")
    )


def test_bound_sources_are_unioned_and_key_filters_pushed_down(spark, database):
    sql = "SELECT id AS user_master_id, MAX(kind) AS master_user_type_id FROM accounts GROUP BY id"
    extra_df = table(
        spark, "master_user_type_id int, user_master_id int", [(4, 3), (4, 5)]
    )
    shards = [DatabaseQuery(database, sql, "user_master_id", 2), extra_df]
    sources = Sources(spark, bound={"user_master": shards})
    assert rows(sources["user_master"]) == sort_rows([*ACCOUNTS, (3, 4), (5, 4)])

    keys = table(spark, "user_master_id bigint", [(1,), (3,), (3,), (None,)])
    matched_df = sources.matching("user_master", Keys(keys))
    assert rows(matched_df) == [(1, 1), (3, 4), (3, 9)]
    assert [row[0] for row in rows(shards[0].read(spark, keys))] == [1, 3]
    assert [
        row[0] for row in rows(replace(shards[0], most_listed=1).read(spark, keys))
    ] == [1, 2, 3]
    assert sources.matching("user_master", Keys(keys.limit(0))).isEmpty()


def test_unions_content_tables_with_different_schemas(spark):
    common_columns = "1 AS content_id, 'title' AS title, DATE '2024-05-01' AS published_at, 3 AS status"
    articles = spark.sql(
        f"SELECT {common_columns}, 1 AS content_type, 'text' AS body, 4 AS category_id"
    )
    papers = spark.sql(
        f"SELECT {common_columns}, 6 AS content_type, 'author' AS category_text"
    )
    assert rows(
        Sources(spark, bound={"content_items": [articles, papers]})["content_items"]
    ) == [
        (1, 1, "title", "text", 4, None, at("2024-05-01"), 3),
        (1, 6, "title", None, None, "author", at("2024-05-01"), 3),
    ]
    with pytest.raises(SourceError, match="lacks the columns title"):
        Sources(spark, bound={"content_items": [articles, papers.drop("title")]})[
            "content_items"
        ]


def test_repr_omits_credentials():
    # Dummy credentials for this test.
    database = Database(
        "jdbc:x://host?token=secret", "secret", "secret", {"key": "secret"}
    )
    assert "secret" not in repr(DatabaseQuery(database, "SELECT 1"))


def test_pandas_transform_preserves_nullable_bigint_precision(
    spark, configure, tmp_path
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 2)
    df = table(spark, "n bigint", [(2**62 + 1,), (None,), (5,)]).coalesce(1)

    def increment_and_drop_nulls(batch: pd.DataFrame) -> pd.DataFrame:
        return batch.assign(n=batch["n"] + 1).dropna()

    result, row_count = land(
        df, f"{tmp_path}/numbers", transform=increment_and_drop_nulls
    )
    assert (rows(result), row_count) == ([(6,), (2**62 + 2,)], 2)
    assert land(df.limit(0), f"{tmp_path}/numbers")[1] == 0


def test_pagination_has_no_overlaps_or_gaps(spark, tmp_path):
    links = [{"id": n, "created_at": f"2024-01-0{1 + n % 2}"} for n in range(5)]
    users = [{"uid": uid} for uid in (3, 50, 51, 2**40)]
    write_sources(
        tmp_path, shortlink_short_urls=[*links, {"id": 9}], user_data_index=users
    )
    pages = [
        jobs.shortlinks_page_by_offset(spark, tmp_path, offset=n, size=3)
        for n in (0, 3)
    ]
    numbered_rows = [
        row for page in pages for row in rows(page, "row_no", "shorturl_id")
    ]
    assert numbered_rows == list(enumerate([0, 2, 4, 1, 3], 1))
    page = jobs.users_page_after_key(spark, tmp_path, last_key=3, size=2)
    assert rows(page, "row_no", "uid") == [(1, 50), (2, 51)]


def test_offset_pagination_with_skewed_timestamps(spark):
    timestamps = ["2024-03-10 02:30:00.5", "2024-03-10 02:30:00.5", "2024-03-11"]
    records = [(timestamps[n % 3], n * 7919 % 10_007) for n in range(10_000)] + [
        (None, 1)
    ]
    df = table(spark, "time timestamp_ntz, id bigint", records).repartition(3)
    expected = [(row_number, *row) for row_number, row in enumerate(rows(df), 1)]
    assert rows(page_by_offset(df, ["time", "id"], 20, 900)) == expected[20:920]
    assert rows(page_by_offset(df, ["time", "id"], 9_000, 5)) == expected[9_000:9_005]
    assert page_by_offset(df, ["time", "id"], 20_000, 5).isEmpty()


@pytest.mark.parametrize("compressed", [False, True])
def test_csv_round_trip_preserves_special_characters(spark, tmp_path, compressed):
    texts = [
        ' "a", b\n',
        "a\r\nb",
        "a\rb",
        "\r",
        "\\",
        '\\"',
        '"',
        '""',
        "#a",
        " ",
        "\t🩺",
        "text",
    ]
    schema = "text string, n bigint, again string"
    df = table(
        spark, schema, [(text, n, text) for n, text in enumerate([*texts, None])]
    )
    write_csv(df.repartition(2), str(tmp_path), compressed)
    assert rows(read_csv(spark, tmp_path, schema)) == rows(df)


def test_reloads_edited_catalog(spark, tmp_path):
    # The malformed values are synthetic test data.
    header = "note,type_id,type,title,specialities,publication_date,status,reach,popularity\n"
    body = 'x,12.0,MedWiki, a ,not found,2024-06-01,,many,3\nx,2,SPQs,"",b,soon,1,0,0\n'
    (tmp_path / "edited.csv").write_text(header + body)
    assert rows(jobs.reload_catalog(spark, tmp_path / "edited.csv")) == [
        ("MedWiki", 12, " a ", None, at("2024-06-01"), None, None, 3),
        ("SPQs", 2, None, "b", None, 1, 0, 0),
    ]
    (tmp_path / "renamed.csv").write_text(header.replace("reach", "readers") + body)
    with pytest.raises(SourceError, match="lacks the columns reach"):
        jobs.reload_catalog(spark, tmp_path / "renamed.csv")


def test_batch_table_handles_failed_writes_and_replays(spark, tmp_path):
    schema = "n bigint, part int"
    batch_table = BatchTable(spark, str(tmp_path / "numbers"), schema, "part")
    assert batch_table.read().isEmpty()
    batch_table.write(0, table(spark, schema, [(1, 1), (2, 2)]))
    failing_df = spark.range(4).selectExpr(
        "IF(id = 3, raise_error('stop'), id) AS n", "1 AS part"
    )
    with pytest.raises(Exception, match="stop"):
        batch_table.write(1, failing_df, rebalance=False)
    assert rows(batch_table.read()) == [(1, 1, 0), (2, 2, 0)]

    batch_table.write(1, table(spark, schema, [(6, 3)]))
    batch_table.write(1, table(spark, schema, [(5, 1)]))
    batch_table.write(2, table(spark, schema, []))
    assert rows(spark.read.parquet(batch_table.path), "n", "batch") == [
        (1, 0),
        (2, 0),
        (5, 1),
    ]
    assert rows(batch_table.read(before=1), "n") == [(1,), (2,)]
    with pytest.raises(OutputError, match="ahead of batch 0"):
        batch_table.write(0, table(spark, schema, [(7, 1)]))


def test_upsert_writes_only_changed_rows(spark, tmp_path):
    schema = "key bigint, part int, n bigint"
    batch_table = BatchTable(spark, str(tmp_path), schema, "part")

    def upsert_and_read_batch(batch_id, *records):
        def merge_by_max(combined_df):
            return combined_df.groupBy("key", "part").agg(F.max("n").alias("n"))

        upsert(
            batch_table, batch_id, table(spark, schema, records), "key", merge_by_max
        )
        return rows(batch_table.read().where(F.col("batch") == batch_id), "key", "n")

    assert upsert_and_read_batch(0, (1, 0, 5), (2, 0, None), (3, 1, None)) == [
        (1, 5),
        (2, None),
        (3, None),
    ]
    for _ in range(2):
        assert upsert_and_read_batch(1, (1, 0, 4), (2, 0, 7), (3, 1, None)) == [(2, 7)]
    assert rows(latest(batch_table.read(), "key")) == [
        (1, 0, 5),
        (2, 0, 7),
        (3, 1, None),
    ]


def test_applying_diff_to_old_snapshot_yields_new_snapshot(spark):
    old_df = table(spark, "key bigint, n bigint", [(1, 1), (2, 2), (3, 3), (4, None)])
    new_df = table(
        spark, "key bigint, n bigint", [(1, 1), (2, None), (4, None), (5, 5)]
    )
    changes = diff_snapshots(old_df, new_df, "key")
    assert rows(changes) == [(2, None, False), (3, 3, True), (5, 5, False)]
    history = old_df.selectExpr("*", "false AS deleted", "0 AS batch")
    assert rows(latest(history.union(changes.selectExpr("*", "1")), "key")) == rows(
        new_df
    )


def test_scratch_scope_cleans_up_only_its_own_tables_on_error(
    spark, configure, tmp_path
):
    configure("spark.sql.legacy.setCommandRejectsSparkCoreConfs", False)
    configure("spark.checkpoint.dir", str(tmp_path))
    outer_df = materialize(spark.range(1))
    with pytest.raises(ZeroDivisionError), scratch_scope():
        run_concurrently(spark, lambda: materialize(outer_df), lambda: 1 / 0)
    assert rows(outer_df) == [(0,)] and len(list(tmp_path.iterdir())) == 1


def test_iteration_materializer_retains_last_two_checkpoints(
    spark, configure, tmp_path
):
    configure("spark.sql.legacy.setCommandRejectsSparkCoreConfs", False)
    configure("spark.checkpoint.dir", str(tmp_path))
    materializer = IterationMaterializer()
    df = spark.range(1)
    for _ in range(4):
        df = materializer.save(df.selectExpr("id + 1 AS id"))
    assert rows(df) == [(4,)] and len(list(tmp_path.iterdir())) == 2


def test_materialize_writes_to_checkpoint_dir(spark, configure, tmp_path):
    configure("spark.sql.legacy.setCommandRejectsSparkCoreConfs", False)
    configure("spark.checkpoint.dir", str(tmp_path))
    assert all(
        str(tmp_path) in file for file in materialize(spark.range(3)).inputFiles()
    )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(SettingsError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(conf={}, sparkContext=context), "table")
