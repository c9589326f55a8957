"""Helpers for applying Python functions to text in Arrow batches of bounded byte size."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Batches = Iterator[pa.RecordBatch]
# One sequence, NumPy array or Arrow array for each output column.
Columns = Sequence

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_TEXT_BATCH_BYTES = "2m"
_CHARS_PER_CACHE_SLOT = 32


def map_batches(
    df: DataFrame,
    func: Callable[[Batches], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Apply ``mapInArrow`` with a function that yields plain columns in ``schema`` order.

    Text processing uses many times the input size in memory, so batches are capped at 2 MB unless
    the session already sets a limit. A text that exceeds the limit is not split.
    """
    conf = df.sparkSession.conf
    if conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        conf.set(_BATCH_BYTES_CONFIG_KEY, _TEXT_BATCH_BYTES)
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(batches: Batches) -> Batches:
        for columns in func(batches):
            arrays = [
                _as_array(values, field.type)
                for values, field in zip(columns, arrow_schema)
            ]
            if arrays:
                yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)
        # Workers are reused across tasks and would otherwise retain all memory Arrow has allocated.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, spark_schema)


def map_texts(
    df: DataFrame, func: Callable[[list[str]], Columns], added_schema: str
) -> DataFrame:
    """Replace the ``text`` column with the ``added_schema`` columns that ``func`` computes from it.

    Every task has its own copy of ``func``, so it may keep a cache.
    """
    passthrough_fields = [field for field in df.schema if field.name != "text"]
    passthrough_names = [field.name for field in passthrough_fields]

    def process_partition(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            yield [
                *batch.select(passthrough_names).columns,
                *func(batch["text"].to_pylist()),
            ]

    return map_batches(
        df,
        process_partition,
        StructType([*passthrough_fields, *StructType.fromDDL(added_schema)]),
    )


class BoundedCache(dict):
    """A memoization cache limited to ``capacity`` slots.

    A string key uses an extra slot for every 32 characters, so long strings cannot bloat the cache.
    When full, it evicts the newest half, since frequent keys tend to be inserted first.
    """

    def __init__(self, func: Callable, capacity: int):
        super().__init__()
        self._function = func
        self._capacity = capacity
        self._taken = 0

    def __missing__(self, argument):
        result = self._function(argument)
        slots = _places(argument)
        half_capacity = self._capacity // 2
        if slots > half_capacity:
            return result
        if self._taken + slots > self._capacity:
            while self._taken > half_capacity:
                self._taken -= _places(self.popitem()[0])
        self[argument] = result
        self._taken += slots
        return result


def make_worker_cache(
    spark: SparkSession, cache_factory: Callable[[], BoundedCache]
) -> Callable[[], BoundedCache]:
    """Return a getter for a cache shared by successive tasks on the same Python worker.

    Workers retain broadcast values between tasks, so an initially empty broadcast list holds it.
    """
    cache_broadcast = spark.sparkContext.broadcast([])

    def get_cache() -> BoundedCache:
        if not cache_broadcast.value:
            cache_broadcast.value.append(cache_factory())
        return cache_broadcast.value[0]

    return get_cache


def _places(argument: object) -> int:
    if isinstance(argument, str):
        return 1 + len(argument) // _CHARS_PER_CACHE_SLOT
    return max(map(_places, argument)) if isinstance(argument, tuple) else 1


def _as_array(values: Sequence, data_type: pa.DataType) -> pa.Array:
    return (
        values.cast(data_type)
        if isinstance(values, pa.Array)
        else pa.array(values, data_type)
    )
