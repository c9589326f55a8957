"""Distributed database lookups for arbitrarily large sets of non-contiguous keys.

Range predicates prune nothing when keys are random, and Spark's JDBC source takes its predicates
from the driver, which cannot hold all the keys. Instead, Spark hashes the keys into small chunks,
and the executors query each chunk through a Python client, passing the keys as bind parameters.

Task functions are closures, which Spark serializes by value. Executors therefore need PyArrow and
the database client, but not this package.
"""

from collections.abc import Callable, Iterator, Mapping
from contextlib import closing
from dataclasses import dataclass, field
from importlib import import_module

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType, TimestampNTZType, TimestampType

from reachmill.sources.workspace import materialize

_TRUE_PREDICATE = "1 = 1"
# Keys are chunked by hash; this average keeps IN lists under some databases' 1,000-value limit.
_KEYS_PER_LIST = 750
# Placeholder template for the n-th parameter in each PEP 249 ``paramstyle``.
_PARAMSTYLE_PLACEHOLDERS = {
    "qmark": "?",
    "numeric": ":{}",
    "named": ":k{}",
    "format": "%s",
    "pyformat": "%(k{})s",
}

RecordBatches = Iterator[pa.RecordBatch]
# Runs a query given a select list, keys and an extra predicate, and returns the cursor.
QueryExecutor = Callable[[str, pa.Array, str], object]
# Handles one request, which consists of a list of keys and a predicate.
RequestHandler = Callable[[QueryExecutor, pa.Array, str], RecordBatches]


@dataclass(frozen=True)
class Client:
    """The name of a DB-API module, such as ``pymysql``, and its ``connect`` arguments."""

    module: str
    arguments: Mapping[str, object] = field(default_factory=dict, repr=False)


@dataclass(frozen=True)
class KeyLookup:
    """Reads rows by key from ``sql``, whose result has ``schema``, over ``tasks`` connections.

    Given an integer ``row_key``, a request matching more than ``most_rows`` rows is split into
    ranges of that column. This spreads a hot key across tasks, so no client buffers all its rows.
    """

    client: Client
    sql: str
    schema: StructType
    row_key: str | None
    tasks: int
    most_rows: int

    def read(self, keys_df: DataFrame) -> DataFrame:
        """Return only the rows that match the single-column ``keys_df``, each exactly once.

        Duplicate keys are allowed, nulls never match, and empty input returns no rows. ``keys_df``
        is evaluated twice, so it should be materialized. All timestamps are local: timezone-aware
        values are converted to the session time zone, and naive values are left unchanged.
        """
        (column,) = keys_df.columns
        non_null_keys = keys_df.dropna()
        chunk_id = F.pmod(
            F.xxhash64(column), F.lit(1 + non_null_keys.count() // _KEYS_PER_LIST)
        )
        key_chunks = non_null_keys.groupBy(chunk_id).agg(
            F.collect_set(column).alias("keys")
        )
        requests = key_chunks.select("keys", F.lit(_TRUE_PREDICATE).alias("condition"))
        if self.row_key not in (None, column):
            # The ranges depend on live database contents, so a retry must not recompute them.
            splitter = _make_request_splitter(
                self.row_key, self.most_rows, to_arrow_schema(requests.schema)
            )
            requests = materialize(
                self._served(requests, column, splitter, requests.schema)
            )
        output_schema = StructType(list(map(_to_ntz_field, self.schema)))
        time_zone = keys_df.sparkSession.conf.get("spark.sql.session.timeZone")
        fetcher = _make_row_fetcher(
            column, self.most_rows, to_arrow_schema(output_schema), time_zone
        )
        return self._served(requests, column, fetcher, output_schema)

    def _served(
        self,
        requests: DataFrame,
        column: str,
        handler: RequestHandler,
        schema: StructType,
    ) -> DataFrame:
        module_name = self.client.module
        connect_args = dict(self.client.arguments)
        sql = self.sql

        def process_partition(batches: RecordBatches) -> RecordBatches:
            module = import_module(module_name)
            with closing(module.connect(**connect_args)) as conn, closing(
                conn.cursor()
            ) as cursor:
                placeholder = _PARAMSTYLE_PLACEHOLDERS[module.paramstyle]
                source_sql = sql.replace("%", "%%") if "%" in placeholder else sql

                def execute_query(select_list: str, keys: pa.Array, condition: str):
                    params = {f"k{n}": key for n, key in enumerate(keys.to_pylist(), 1)}
                    placeholders = ", ".join(
                        map(placeholder.format, range(1, len(params) + 1))
                    )
                    cursor.execute(
                        f"SELECT {select_list} FROM ({source_sql}) source_rows "
                        f"WHERE {column} IN ({placeholders}) AND {condition}",
                        params if "k" in placeholder else list(params.values()),
                    )
                    return cursor

                for batch in batches:
                    for keys, condition in zip(
                        batch["keys"], batch["condition"].to_pylist()
                    ):
                        yield from handler(execute_query, keys.values, condition)

        return requests.repartition(self.tasks).mapInArrow(process_partition, schema)


def _make_request_splitter(
    row_key: str, max_rows: int, schema: pa.Schema
) -> RequestHandler:
    """Build a handler that bisects a request on ``row_key`` until each range is small enough.

    Every row falls in exactly one range, including rows inserted after the split.
    """
    aggregates = f"COUNT(*), MIN({row_key}), MAX({row_key})"

    def split_request(
        execute_query: QueryExecutor, keys: pa.Array, condition: str
    ) -> RecordBatches:
        pending = [(_TRUE_PREDICATE, _TRUE_PREDICATE)]
        while pending:
            lower_bound, upper_bound = pending.pop()
            predicate = f"{condition} AND {lower_bound} AND {upper_bound}"
            ((row_count, low, high),) = execute_query(
                aggregates, keys, predicate
            ).fetchall()
            if row_count <= max_rows or low == high:
                yield pa.record_batch([[keys.to_pylist()], [predicate]], schema=schema)
            else:
                midpoint = (int(low) + int(high)) // 2
                pending.append(
                    (lower_bound, f"({row_key} <= {midpoint} OR {row_key} IS NULL)")
                )
                pending.append((f"{row_key} > {midpoint}", upper_bound))

    return split_request


def _make_row_fetcher(
    column: str, max_rows: int, schema: pa.Schema, time_zone: str
) -> RequestHandler:
    """Build a handler that fetches the rows matching a request's keys exactly.

    A database that ignores case or padding also returns rows for other chunks; these are dropped.
    """
    key_index = [name.lower() for name in schema.names].index(column.lower())

    def to_arrow_array(values: tuple, data_type: pa.DataType) -> pa.Array:
        array = pa.array(values)
        if pa.types.is_timestamp(array.type) and array.type.tz:
            array = pc.local_timestamp(array.cast(pa.timestamp("us", time_zone)))
        return array.cast(data_type)

    def fetch_rows(
        execute_query: QueryExecutor, keys: pa.Array, condition: str
    ) -> RecordBatches:
        cursor = execute_query("*", keys, condition)
        while rows := cursor.fetchmany(max_rows):
            arrays = list(map(to_arrow_array, zip(*rows), schema.types))
            is_exact_match = pc.is_in(arrays[key_index].cast(keys.type), keys)
            yield pa.record_batch(arrays, schema=schema).filter(is_exact_match)

    return fetch_rows


def _to_ntz_field(column: StructField) -> StructField:
    is_tz_aware = isinstance(column.dataType, TimestampType)
    return StructField(
        column.name, TimestampNTZType() if is_tz_aware else column.dataType
    )
