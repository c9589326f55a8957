"""Filter a large history table to a set of keys before any shuffle.

Three filters run in sequence, each more expensive and more precise than the last. Key ranges are
pushed down to the scan to skip files and row groups. A Bloom filter drops nearly all remaining
non-matching rows map-side. An exact semi-join removes the false positives.
"""

import operator
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachmill.operators.joins import fits_broadcast, join_skewed
from reachmill.operators.key_ranges import KeyRange, compute_key_ranges
from reachmill.operators.profiles import ProfiledTable

_MAX_PUSHDOWN_RANGES = 32

_WORDS_PER_BLOCK = 8
# This many keys per 512-bit block gives a false positive rate of about 1 in 300.
_KEYS_PER_BLOCK = 40
# Caps the Bloom filter at 64 MB. The filter is still used at up to twice its key capacity.
MOST_BLOCKS = 1 << 20


class Keys(NamedTuple):
    """A materialized table of keys, with the min/max ``span`` of its first column if known."""

    rows: DataFrame
    span: KeyRange | None = None

    @classmethod
    def of(cls, table: ProfiledTable, column: str, name: str) -> "Keys":
        """Build keys from a profiled table's column, aliased to its ``name`` in the target table."""
        return cls(table.rows.selectExpr(f"{column} AS {name}"), table.span(column))


def filter_by_keys(rows: DataFrame, keys: Keys, exact: bool = True) -> DataFrame:
    """Return the rows matching ``keys``, whose columns must be a subset of those in ``rows``.

    Keys may contain duplicates, and nulls never match. Callers that join on the keys later anyway
    can disable ``exact`` to avoid a shuffle at the cost of a few false positives.

    In that mode, if the ranges are dense and ``rows`` is small enough to broadcast, only the range
    filter is applied: keeping the extra rows is cheaper than building a more precise filter.
    """
    ranges = compute_key_ranges(keys.rows, _MAX_PUSHDOWN_RANGES, keys.span)
    first_key = F.col(keys.rows.columns[0])
    in_ranges = reduce(
        operator.or_,
        (first_key.between(*key_range[:2]) for key_range in ranges),
        F.lit(False),
    )
    if (
        not exact
        and all(key_range.dense for key_range in ranges)
        and fits_broadcast(rows)
    ):
        return rows.where(in_ranges)
    return semi_join(
        rows.where(in_ranges),
        keys.rows,
        sum(key_range.rows for key_range in ranges),
        exact,
    )


def semi_join(
    rows: DataFrame, keys: DataFrame, num_keys: int, exact: bool = True
) -> DataFrame:
    """Filter like ``filter_by_keys``, but without range pushdown.

    ``num_keys`` may be an estimate. Small key sets are broadcast directly.
    """
    num_blocks = 1 + num_keys // _KEYS_PER_BLOCK
    columns = rows.columns
    if not fits_broadcast(keys) and num_blocks <= 2 * MOST_BLOCKS:
        rows = apply_bloom_filter(rows, keys, min(num_blocks, MOST_BLOCKS))
        if not exact:
            return rows
    return join_skewed(rows, keys.distinct(), keys.columns, "left_semi").select(
        *columns
    )


def apply_bloom_filter(rows: DataFrame, keys: DataFrame, num_blocks: int) -> DataFrame:
    """Return all rows matching ``keys``, plus a few false positives, without shuffling ``rows``.

    Implements a split-block Bloom filter (Putze, Sanders and Singler, 2007) as a table: each key
    hashes to one block and sets one bit in each of its words. The table is broadcast because its
    size depends only on ``num_blocks``, not on the number or length of the keys.
    """
    dtypes = dict(rows.dtypes)
    # Hashes are type-dependent, so cast both sides to the column types of ``rows``.
    hash_sql = f"xxhash64({', '.join(f'TRY_CAST({name} AS {dtypes[name]})' for name in keys.columns)})"
    block_index = F.expr(f"pmod(xxhash64({hash_sql}), {num_blocks})")
    bit_masks = {
        f"_word{word}": f"shiftleft(1L, int(shiftright({hash_sql}, {6 * word}) & 63))"
        for word in range(_WORDS_PER_BLOCK)
    }
    word_aggs = (
        F.expr(f"bit_or({mask}) AS {word}") for word, mask in bit_masks.items()
    )
    bloom_df = keys.groupBy(block_index.alias("_block")).agg(*word_aggs)
    all_bits_set = F.expr(
        " AND ".join(f"{word} & {mask} != 0" for word, mask in bit_masks.items())
    )
    return rows.join(
        F.broadcast(bloom_df),
        (F.col("_block") == block_index) & all_bits_set,
        "left_semi",
    )
