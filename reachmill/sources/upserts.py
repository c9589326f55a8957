"""Batch upserts into a keyed table, with cost proportional to batch size rather than table size."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from reachmill.operators import ColumnNames, as_column_names
from reachmill.operators.changes import diff_snapshots, latest
from reachmill.sources.batches import BatchTable
from reachmill.sources.workspace import materialize


def upsert(
    table: BatchTable,
    batch_id: int,
    batch_df: DataFrame,
    key: ColumnNames,
    combine: Callable[[DataFrame], DataFrame],
) -> None:
    """Write only the changed rows. ``combine`` reduces existing and new rows to one per key."""
    incoming_df = materialize(combine(batch_df))
    keys_df = incoming_df.select(*as_column_names(key), table.divided_by)
    existing_df = latest(table.matching(keys_df, before=batch_id), key)
    table.write(
        batch_id,
        diff_snapshots(existing_df, combine(incoming_df.unionByName(existing_df)), key),
    )
