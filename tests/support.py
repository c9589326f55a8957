"""Shared test helpers for writing small source tables and comparing results with SQL."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping
from datetime import date, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from reachmill.operators.rows import create_small_dataframe
from reachmill.sources.schemas import SOURCE_SCHEMAS, parse_column_types

ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
DUCKDB_TYPES = {
    "BIGINT": "bigint",
    "INTEGER": "int",
    "VARCHAR": "string",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}

at = datetime.fromisoformat


def typed(value: object, kind: str) -> object:
    """Parse ISO strings for date and timestamp types; return other values unchanged."""
    if isinstance(value, str) and kind == "timestamp_ntz":
        return at(value)
    if isinstance(value, str) and kind == "date":
        return date.fromisoformat(value)
    return value


def table(spark: SparkSession, schema: str, records: Iterable[tuple]) -> DataFrame:
    dtypes = parse_column_types(schema).values()
    return create_small_dataframe(
        spark, [list(map(typed, record, dtypes)) for record in records], schema
    )


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, with nulls first."""
    return sort_rows(df.select(*columns).collect() if columns else df.collect())


def sort_rows(records: Iterable[Iterable]) -> list[tuple]:
    def sort_key(record: tuple) -> list:
        return [
            (v is not None, round(v, 6) if isinstance(v, float) else v) for v in record
        ]

    return sorted(map(tuple, records), key=sort_key)


def add_parquet_file(
    folder: Path, table_name: str, records: pa.Table | Iterable[Mapping]
) -> None:
    """Append a Parquet file to a source table. Columns missing from a record are set to null."""
    if not isinstance(records, pa.Table):
        dtypes = parse_column_types(SOURCE_SCHEMAS[table_name])
        schema = pa.schema(
            {column: ARROW_TYPES[dtype] for column, dtype in dtypes.items()}
        )
        typed_records = [
            {c: typed(value, dtypes[c]) for c, value in record.items()}
            for record in records
        ]
        records = pa.Table.from_pylist(typed_records, schema)
    table_dir = folder / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        records, table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    )


def write_sources(folder: Path, **tables: pa.Table | Iterable[Mapping]) -> Path:
    """Write all source tables, using an empty table for any that are not provided."""
    for table_name in SOURCE_SCHEMAS:
        add_parquet_file(folder, table_name, tables.pop(table_name, []))
    assert not tables, f"unknown tables {list(tables)}"
    return folder


def connect(folder: Path | str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{file_pattern}'")
    return connection


def run_query(folder: Path | str, sql: str) -> list[tuple]:
    with connect(folder) as connection:
        return connection.execute(sql).fetchall()


def assert_same_rows(actual: Iterable[Iterable], expected: Iterable[Iterable]) -> None:
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        )
        assert (
            rows_match
        ), f"got {actual_row}, expected {expected_row} ({len(actual)} and {len(expected)} rows)"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(df: DataFrame, folder: Path | str, sql: str) -> int:
    """Assert that column names, types and rows match the SQL result; return the row count."""
    with connect(folder) as connection:
        relation = connection.sql(sql)
        dtypes = [DUCKDB_TYPES.get(str(dtype), str(dtype)) for dtype in relation.types]
        schema = list(zip(relation.columns, dtypes))
        expected = relation.fetchall()
    assert df.dtypes == schema, f"got {df.dtypes}, expected {schema}"
    assert_same_rows(df.collect(), expected)
    return len(expected)


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
