"""Summarize a large key set as a few tight ranges for predicate pushdown.

A scan cannot test a million keys, but it can check a few ranges against file min/max statistics,
and a database can check them against its index. Keys are grouped into progressively finer bins,
and only the bounds of a limited number of bins are collected to the driver.
"""

from itertools import pairwise
from os.path import commonprefix
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType

_MAX_BINS = 8_192
_MAX_PASSES = 12


class KeyRange(NamedTuple):
    """An inclusive range whose bounds are actual keys. The ``rows`` count includes duplicates."""

    low: object
    high: object
    rows: int

    @property
    def dense(self) -> bool:
        """Whether the keys are integers and the row count is at least half the range's width."""
        return isinstance(self.low, int) and self.high - self.low < 2 * self.rows


def compute_key_ranges(
    keys_df: DataFrame, max_ranges: int, span: KeyRange | None = None
) -> list[KeyRange]:
    """Cover the first column's non-null values with up to ``max_ranges`` sorted, disjoint ranges.

    Integers are split at their widest gaps. Strings are split by prefix, so a range's bounds have
    the same common prefix as all its keys. Other types yield a single range. ``keys_df`` may be
    scanned several times, so it should be materialized. It is not scanned at all if the overall
    ``span`` is provided and is dense.
    """
    field = keys_df.schema[0]
    non_null_keys = keys_df.select(F.col(field.name).alias("key")).where(
        "key IS NOT NULL"
    )
    ranges = _compute_bin_bounds(non_null_keys, "true", 1) if span is None else [span]
    if isinstance(field.dataType, IntegralType):
        return _refine_integer_ranges(
            non_null_keys, ranges, min(max_ranges, _MAX_BINS // 4)
        )
    return (
        _refine_string_ranges(non_null_keys, ranges, max_ranges)
        if isinstance(field.dataType, StringType)
        else ranges
    )


def _refine_integer_ranges(
    keys_df: DataFrame, ranges: list[KeyRange], max_ranges: int
) -> list[KeyRange]:
    """Re-bin the keys more finely each pass until the total range width stops shrinking much."""
    for _ in range(_MAX_PASSES):
        if (width := _total_width(ranges)) <= 2 * sum(
            key_range.rows for key_range in ranges
        ):
            break
        bin_width = width // (_MAX_BINS // 2) + 1
        ranges = _merge_bins(
            _compute_bin_bounds(keys_df, f"key DIV {bin_width}L", _MAX_BINS), max_ranges
        )
        if bin_width == 1 or 16 * _total_width(ranges) > width:
            break
    return ranges


def _refine_string_ranges(
    keys_df: DataFrame, ranges: list[KeyRange], max_ranges: int
) -> list[KeyRange]:
    """Bin by prefix, extending it each pass to the first character that differs within a range."""
    for _ in range(_MAX_PASSES):
        prefix_lengths = [
            len(commonprefix([low, high])) for low, high, _ in ranges if low != high
        ]
        if (
            not prefix_lengths
            or len(
                refined := _compute_bin_bounds(
                    keys_df, f"left(key, {min(prefix_lengths) + 1})", max_ranges
                )
            )
            > max_ranges
        ):
            break
        ranges = refined
    return ranges


def _compute_bin_bounds(
    keys_df: DataFrame, bin_sql: str, max_bins: int
) -> list[KeyRange]:
    """Return the key range of each bin; ``max_bins + 1`` results mean the limit was exceeded."""
    bounds_df = keys_df.groupBy(F.expr(bin_sql)).agg(
        F.expr("struct(min(key), max(key), count(*))")
    )
    return sorted(KeyRange(*bounds) for _, bounds in bounds_df.take(max_bins + 1))


def _merge_bins(bins: list[KeyRange], max_ranges: int) -> list[KeyRange]:
    """Merge adjacent bins, keeping only the widest gaps and ignoring those that prune little."""
    gap_threshold = 1 + _total_width(bins) // max_ranges
    gaps = [
        (right.low - left.high, i) for i, (left, right) in enumerate(pairwise(bins), 1)
    ]
    splits = sorted(
        i
        for gap, i in sorted(gaps, reverse=True)[: max_ranges - 1]
        if gap > gap_threshold
    )
    groups = filter(
        None, (bins[start:end] for start, end in pairwise([0, *splits, len(bins)]))
    )
    return [
        KeyRange(group[0].low, group[-1].high, sum(b.rows for b in group))
        for group in groups
    ]


def _total_width(ranges: list[KeyRange]) -> int:
    return sum(high - low + 1 for low, high, _ in ranges)
