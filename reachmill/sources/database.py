"""Reading from SQL databases over JDBC."""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from itertools import pairwise
from os.path import commonprefix

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructField

from reachmill.operators.key_ranges import KeyRange, compute_key_ranges
from reachmill.operators.rows import create_small_dataframe
from reachmill.sources.key_lookup import Client, KeyLookup
from reachmill.sources.summaries import Summary

_TRUE_PREDICATE = "1 = 1"
_KEYS_PER_QUERY = 1_000
_RANGES_PER_QUERY = 256
# Characters that cannot be escaped portably across SQL dialects: control characters, the
# backslash, and the currency signs that some character sets convert to a backslash.
_UNSAFE_CHAR_PATTERN = re.compile(r"[\x00-\x1f\\¥₩]")
# LIKE metacharacters other than the single-character wildcard.
_LIKE_WILDCARD_PATTERN = re.compile(r"[%\[]")


@dataclass(frozen=True)
class Database:
    """JDBC connection settings. Sensitive fields are omitted from ``repr`` to avoid logging them.

    ``options`` holds extra Spark JDBC options, such as TLS settings. If ``client`` is set,
    executors look up keys that are too numerous for IN lists and too sparse for range scans.
    """

    url: str = field(repr=False)
    user: str | None = field(default=None, repr=False)
    password: str | None = field(default=None, repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    fetch_size: int = 50_000
    client: Client | None = None

    def load(
        self, spark: SparkSession, sql: str, predicates: list[str] | None = None
    ) -> DataFrame:
        """Load a query with one partition per predicate, or a single partition by default."""
        options = {
            "user": self.user,
            "password": self.password,
            "fetchsize": self.fetch_size,
            "preferTimestampNTZ": "true",
            **self.options,
        }
        properties = {
            name: str(value) for name, value in options.items() if value is not None
        }
        table = f"({sql}) source_rows"
        return spark.read.jdbc(
            self.url, table, predicates=predicates, properties=properties
        )


@dataclass(frozen=True)
class DatabaseQuery:
    """A query pushed down to the database, including its joins and aggregations.

    With an integer ``key``, which should be indexed, the result is read in up to ``partitions``
    parallel key ranges. ``partitions`` also caps the number of connections. Without a key, a
    single task reads the result. At most ``most_listed`` values are pushed down as IN lists.
    """

    database: Database
    sql: str
    key: str | None = None
    partitions: int = 32
    most_listed: int = 200_000

    def read(self, spark: SparkSession, keys_df: DataFrame | None = None) -> DataFrame:
        """Read the query result, returning each row exactly once regardless of key distribution.

        ``keys_df`` holds distinct values of one result column to push down as a filter. If there
        are too many for IN lists, integers are filtered by range and strings by prefix, so the
        caller must still join on the keys. If the database has a client, exact key lookups are
        used instead, unless the keys form dense ranges.
        """
        if keys_df is None:
            return self._read_where(spark, _TRUE_PREDICATE)
        (column,) = keys_df.schema
        values = [value for (value,) in keys_df.dropna().take(self.most_listed + 1)]
        if len(values) <= self.most_listed:
            return self._read_listed(spark, column, sorted(set(values)))
        is_integral = isinstance(column.dataType, IntegralType)
        if self.database.client and not is_integral:
            return self._lookup(spark).read(keys_df)
        ranges = compute_key_ranges(keys_df, _RANGES_PER_QUERY)
        if self.database.client and not all(key_range.dense for key_range in ranges):
            return self._lookup(spark).read(keys_df)
        condition = f"({' OR '.join(_range_predicate(column.name, key_range) for key_range in ranges)})"
        if not is_integral:
            return self._read_where(spark, condition)
        # Split on key quantiles to balance tasks without querying the database for boundaries.
        quantiles = [i / self.partitions for i in range(self.partitions)]
        (boundaries,) = keys_df.agg(F.percentile_approx(column.name, quantiles)).first()
        predicates = _parts(condition, column.name, sorted(set(boundaries))[1:])
        return self.database.load(spark, self.sql, predicates)

    def summarised(self, aggregation: Summary) -> DatabaseQuery:
        """Return a query that pushes the aggregation down to the database.

        Reads are partitioned only by grouping columns, so no group is split across tasks.
        ClickHouse, PostgreSQL and MySQL 8.0.22+ apply such predicates before aggregating.
        """
        key = self.key if self.key in aggregation.by else None
        return replace(self, sql=aggregation.sql(self.sql), key=key)

    def _lookup(self, spark: SparkSession) -> KeyLookup:
        database = self.database
        credentials = {"user": database.user, "password": database.password}
        auth_args = {
            name: value for name, value in credentials.items() if value is not None
        }
        client = replace(
            database.client, arguments={**auth_args, **database.client.arguments}
        )
        schema = database.load(spark, self.sql, ["1 = 0"]).schema
        return KeyLookup(
            client, self.sql, schema, self.key, self.partitions, database.fetch_size
        )

    def _read_where(self, spark: SparkSession, condition: str) -> DataFrame:
        boundaries = [] if self.key is None else self._cuts(spark, condition)
        return self.database.load(
            spark, self.sql, _parts(condition, self.key, boundaries)
        )

    def _read_listed(
        self, spark: SparkSession, column: StructField, values: list
    ) -> DataFrame:
        """Query values in IN-list chunks, keeping only rows that exactly match their own chunk.

        A database that ignores case or padding may return the same row for several chunks.
        """
        chunks = [
            values[i : i + _KEYS_PER_QUERY]
            for i in range(0, len(values), _KEYS_PER_QUERY)
        ]
        predicates = [_in_predicate(column.name, chunk) for chunk in chunks] or [
            "1 = 0"
        ]
        df = self.database.load(spark, self.sql, predicates)
        chunk_keys = [
            (value, index) for index, chunk in enumerate(chunks) for value in chunk
        ]
        schema = f"{column.name} {column.dataType.simpleString()}, _list int"
        tagged_df = df.withColumn("_list", F.spark_partition_id()).coalesce(
            self.partitions
        )
        matched_df = tagged_df.join(
            create_small_dataframe(spark, chunk_keys, schema),
            [column.name, "_list"],
            "left_semi",
        )
        return matched_df.select(*df.columns)

    def _cuts(self, spark: SparkSession, condition: str) -> list[int]:
        """Compute the partition boundaries for the key column.

        Repeatedly bisect the widest range and shrink both halves to the keys that exist. With
        equal-width ranges, a single outlier key would put nearly all rows in one partition.
        """
        ranges = [bounds] if (bounds := self._ends(spark, condition, condition)) else []
        while 0 < len(ranges) < self.partitions:
            low, high = widest = max(ranges, key=lambda bounds: bounds[1] - bounds[0])
            if low >= high:
                break
            middle = (low + high) // 2
            gap = self._ends(spark, f"{self.key} > {middle}", f"{self.key} <= {middle}")
            left_max, right_min = gap or (middle, middle + 1)
            ranges.remove(widest)
            ranges += [(low, left_max), (right_min, high)]
        return sorted({low for low, _ in ranges})[1:]

    def _ends(
        self, spark: SparkSession, min_filter: str, max_filter: str
    ) -> tuple[int, int] | None:
        """Return the min key under ``min_filter`` and the max key under ``max_filter``, sorted."""
        bounds_sql = " UNION ALL ".join(
            f"SELECT {agg_fn}({self.key}) AS found_key FROM ({self.sql}) keyed WHERE {condition}"
            for agg_fn, condition in (("MIN", min_filter), ("MAX", max_filter))
        )
        keys = [key for (key,) in self.database.load(spark, bounds_sql).collect()]
        return None if None in keys else (int(min(keys)), int(max(keys)))


def _parts(condition: str, key: str | None, boundaries: list[int]) -> list[str]:
    """Build disjoint partition predicates covering all matching rows, even concurrent inserts."""
    if not boundaries:
        return [condition]
    inner = [f"{key} >= {low} AND {key} < {high}" for low, high in pairwise(boundaries)]
    first = f"{key} < {boundaries[0]} OR {key} IS NULL"
    last = f"{key} >= {boundaries[-1]}"
    return [f"{condition} AND ({predicate})" for predicate in (first, *inner, last)]


def _range_predicate(column: str, key_range: KeyRange) -> str:
    """Build a range predicate. Strings match by prefix because collations vary by database."""
    if key_range.low == key_range.high:
        return _in_predicate(column, [key_range.low])
    if isinstance(key_range.low, str):
        return _like(column, commonprefix([key_range.low, key_range.high]), "%")
    return f"{column} BETWEEN {key_range.low} AND {key_range.high}"


def _in_predicate(column: str, values: list[int] | list[str]) -> str:
    """Build a predicate that matches all of ``values``, possibly with false positives."""
    literals = [
        _sql_literal(value)
        for value in values
        if not _UNSAFE_CHAR_PATTERN.search(str(value))
    ]
    like_predicates = [
        _like(column, value)
        for value in values
        if _UNSAFE_CHAR_PATTERN.search(str(value))
    ]
    return " OR ".join(
        [f"{column} IN ({', '.join(literals)})", *like_predicates]
        if literals
        else like_predicates
    )


def _like(column: str, text: str, suffix: str = "") -> str:
    """Build a LIKE predicate, replacing unsafe characters with the ``_`` wildcard."""
    return f"{column} LIKE {_sql_literal(_LIKE_WILDCARD_PATTERN.sub('_', _UNSAFE_CHAR_PATTERN.sub('_', text)) + suffix)}"


def _sql_literal(value: int | str) -> str:
    return (
        "'{}'".format(value.replace("'", "''"))
        if isinstance(value, str)
        else str(value)
    )
