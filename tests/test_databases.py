"""Test jobs that read from database tables or sources with custom schemas.

Derby runs as an embedded in-memory database, so no server or port is needed.
"""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from reachmill import ContentType, Database, DatabaseQuery, Settings, Sources, jobs
from reachmill.content_types import NativeTable
from reachmill.errors import SourceError
from reachmill.sqlspec import load_statement
from tests.support import assert_matches_sql, at, rows, table, write_sources
from tests.test_monthly_rules import campaign
from tests.test_worked_example import TABLES

DATABASE = Database("jdbc:derby:memory:platform;create=true")


def store(df, table_name: str) -> DatabaseQuery:
    """Write to Derby and return a query. Timestamps and strings use VARCHAR to allow comparison."""
    dtypes = {column.upper(): dtype for column, dtype in df.dtypes}
    string_columns = [column for column, dtype in dtypes.items() if dtype != "bigint"]
    cast_df = df.toDF(*dtypes).withColumns(
        {c: F.col(c).cast("string") for c in string_columns}
    )
    writer = cast_df.fillna("").coalesce(1).write
    if string_columns:
        writer.option(
            "createTableColumnTypes",
            ", ".join(f"{c} VARCHAR(99)" for c in string_columns),
        )
    writer.jdbc(DATABASE.url, table_name)
    select_list = ", ".join(
        f"NULLIF({c}, '') AS {c}" if c in string_columns else c for c in dtypes
    )
    return DatabaseQuery(DATABASE, f"SELECT {select_list} FROM {table_name}")


def test_monthly_run_queries_each_event_table_once_with_key_pushdown(
    spark, tmp_path, monkeypatch
):
    folder = write_sources(tmp_path, **TABLES)
    recorded_predicates = []
    original_load = Database.load
    file_sources = Sources(spark, folder)
    event_tables = ("notification_temp", "notification_logs", "short_url_visits")

    def spy_load(database, session, sql, predicates=None):
        recorded_predicates.extend(predicates)
        return original_load(database, session, sql, predicates)

    monkeypatch.setattr(Database, "load", spy_load)
    result_df = jobs.monthly_run(
        spark,
        file_sources.replacing(**{n: store(file_sources[n], n) for n in event_tables}),
    )
    assert_matches_sql(result_df, folder, load_statement("monthly_run"))
    assert sorted(recorded_predicates) == [
        "short_url_id IN (1, 2, 3)",
        "temp_id IN (1, 2, 3, 4, 5, 6)",
        "transaction_id IN ('t1', 't2', 't3', 't4', 't6')",
    ]


def test_keys_with_special_characters_match_exactly_once(spark):
    # Synthetic keys that mimic SQL injection and malformed SQL.
    special_keys = ["x') OR 1 = 1 --", "back\\", "%", "é", "a\nb"]
    keys = [*special_keys, *(f"key {n}" for n in range(1_500))]
    query = store(table(spark, "k string", zip([*keys, "unwanted"])), "awkward")
    assert rows(query.read(spark, table(spark, "k string", zip(keys)))) == sorted(
        zip(keys)
    )
    fallback_df = replace(query, most_listed=2).read(
        spark, table(spark, "k string", zip(special_keys))
    )
    assert rows(fallback_df) == sorted(zip(special_keys))


def test_drops_only_campaigns_with_malformed_ids(spark, tmp_path, caplog):
    caplog.set_level("INFO", "reachmill")
    raw_ids = zip(
        ["1", f" {2**63 - 1} ", "3", "4", "x5", "6"],
        ["12.0", None, "c-4", "", "6", "1.5"],
    )
    file_sources = Sources(
        spark, write_sources(tmp_path / "in", campaigns=[campaign(1)])
    )
    id_pairs = F.array(
        *(
            F.struct(*(F.lit(raw_id).cast("string") for raw_id in pair))
            for pair in raw_ids
        )
    )
    base_df = file_sources["campaigns"].drop("id", "campaign_content_id")
    campaigns_df = base_df.select(
        "*", F.inline(id_pairs).alias("id", "campaign_content_id")
    )
    sources = file_sources.replacing(campaigns=campaigns_df)
    assert rows(jobs.campaign_intake(spark, sources).drop("source_id")) == [
        (None, 6, "bad_id"),
        (1, 12, "kept"),
        (3, None, "bad_content_id"),
        (4, None, "bad_content_id"),
        (6, None, "bad_content_id"),
        (2**63 - 1, 0, "kept"),
    ]
    assert "read 6 rows, kept 2" in caplog.text
    assert rows(
        jobs.monthly_run(spark, sources, only_stage="campaign_base"), "row_count"
    ) == [(2,)]


@pytest.mark.parametrize("in_database", [False, True])
def test_imports_new_content_type_from_single_config_entry(
    spark, tmp_path, in_database
):
    source_tables = {
        "quizzes": (
            "quiz bigint, heading string, since string, status bigint",
            (4, "Q", "2024-01-02", 1),
        ),
        "audiences": ("quiz bigint, term_id bigint", (4, 1), (4, 1), (5, 1)),
        "content_tags": (
            "content_type bigint, content_id bigint, term_id bigint",
            (9, 4, 2),
        ),
    }
    for name, (schema, *records) in source_tables.items():
        df = table(spark, schema, records)
        (
            store(df, name)
            if in_database
            else df.write.parquet(f"{tmp_path}/{name}.parquet")
        )
    items = NativeTable(
        "quizzes", {"content_id": "quiz", "title": "heading", "published_at": "since"}
    )
    specialities = NativeTable("audiences", {"content_id": "quiz"})

    def run_import(source: NativeTable):
        quiz = ContentType(
            9, "Quiz", "Quizzes", 21, items=source, specialities=specialities
        )
        origin = DATABASE if in_database else tmp_path
        settings = Settings(content_types=(quiz,))
        return rows(
            jobs.content_source_import(spark, origin, tmp_path, settings=settings)
        )

    assert run_import(items) == [
        (9, 4, "Q", None, None, None, at("2024-01-02"), 1, 2, 1)
    ]
    assert Sources(spark, tmp_path)["content_terms"].count() == 4
    with pytest.raises(SourceError, match="Quiz: the table puzzles"):
        run_import(replace(items, table="puzzles"))
    with pytest.raises(SourceError, match="Quiz: quizzes lacks the columns words"):
        run_import(replace(items, columns=items.columns | {"body": "words"}))
