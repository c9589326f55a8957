"""Offset and keyset pagination for single-page exports. Full tables are scanned, never paginated."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reachmill.errors import SettingsError
from reachmill.operators import ColumnNames, as_column_names

_SAMPLE_SIZE = 400


def page_by_offset(
    df: DataFrame, order_by: ColumnNames, offset: int, page_size: int
) -> DataFrame:
    """Skip ``offset`` rows and return the next ``page_size``; ``row_no`` is the global row number.

    ``order_by`` must be unique, or pages could overlap. Most skipped rows are only counted, so
    just a few pages' worth of rows are merged and sorted, regardless of the offset.
    """
    if offset < 0 or page_size < 1:
        raise SettingsError(
            "a page needs an offset of 0 or more and a size of 1 or more"
        )
    order_by = as_column_names(order_by)
    df, remaining_offset = _skip_rows(
        df, order_by, offset, max(page_size, _SAMPLE_SIZE)
    )
    page = (
        _take_at_least(df, order_by, remaining_offset + page_size)
        .orderBy(*order_by)
        .offset(remaining_offset)
        .limit(page_size)
    )
    row_number = F.row_number().over(Window.orderBy(*order_by)).cast("bigint") + offset
    return page.select(row_number.alias("row_no"), "*")


def page_after_key(df: DataFrame, key: str, last_key: int, page_size: int) -> DataFrame:
    """Return the next ``page_size`` rows in key order after ``last_key``, numbered from 1."""
    return page_by_offset(df.where(F.col(key) > last_key), key, 0, page_size)


def _skip_rows(
    df: DataFrame, order_by: list[str], offset: int, target_offset: int
) -> tuple[DataFrame, int]:
    """Filter out leading rows to reduce ``offset`` to ``target_offset`` or less, where possible.

    Returns the remaining rows and the remaining offset.
    """
    if offset > target_offset and df.count() <= offset:
        return df.limit(0), 0
    while (
        offset > target_offset
        and (within_cutoff := _estimate_cutoff_predicate(df, order_by, offset * 3 // 4))
        is not None
    ):
        if not 0 < (num_skipped := df.where(within_cutoff).count()) <= offset:
            break
        df = df.where(~within_cutoff)
        offset = offset - num_skipped
    return df, offset


def _take_at_least(df: DataFrame, order_by: list[str], min_rows: int) -> DataFrame:
    """Return the rows up to a cutoff in the sort order that keeps at least ``min_rows`` rows.

    Without a cutoff, every task would send its own top rows to the single merging task. The
    cutoff is estimated from a sample and verified with a count, so no required row is lost.
    """
    within_cutoff = _estimate_cutoff_predicate(df, order_by, 2 * min_rows)
    return (
        df
        if within_cutoff is None or df.where(within_cutoff).count() < min_rows
        else df.where(within_cutoff)
    )


def _estimate_cutoff_predicate(
    df: DataFrame, order_by: list[str], num_rows: int
) -> Column | None:
    """Use a sample to build a predicate matching roughly the first ``num_rows`` rows.

    Returns None if the sample suggests that all rows would match.
    """
    sample = df.select(*order_by).sample(min(1.0, _SAMPLE_SIZE / num_rows), seed=0)
    sample_head = sample.orderBy(*order_by).limit(_SAMPLE_SIZE)
    sample_rows = sample_head.selectExpr(
        *(f"CAST({name} AS string)" for name in order_by)
    ).collect()
    if len(sample_rows) < _SAMPLE_SIZE:
        return None
    cutoff = [
        F.lit(value).cast(df.schema[name].dataType)
        for name, value in zip(order_by, sample_rows[-1])
    ]
    return F.struct(*order_by) <= F.struct(*cutoff)
