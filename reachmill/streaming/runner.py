"""Shared utilities for the streaming jobs.

Rows arrive days or weeks late, and consumers need both open and closed windows and sessions.
State is therefore stored in Parquet tables instead of a watermarked state store: each micro-batch
recomputes only the affected keys and writes the changes under its batch ID. After a restart,
Spark replays the interrupted batch, which overwrites its previous output, so writes are idempotent.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reachmill.functions import ColumnOrName
from reachmill.sources.workspace import scratch_scope

# Rows loaded more than this many days after their event date are too late for streaming tables.
LATE_AFTER_DAYS = 7


@dataclass(frozen=True)
class Pace:
    """Micro-batch size and trigger settings for a stream.

    Attributes:
        files_per_batch: Maximum number of files per batch. Defaults to all available files.
        every: Trigger interval, such as ``"5 minutes"``. If set, the job runs until it is
            stopped. Otherwise it exits after processing all available data.
    """

    files_per_batch: int | None = None
    every: str | None = None


CATCH_UP_PACE = Pace()


def run(
    stream: DataFrame,
    folder: str,
    process_batch: Callable[[DataFrame, int], None],
    pace: Pace,
) -> None:
    """Call ``process_batch`` with each batch and its ID, checkpointing to ``<folder>/progress``.

    Each batch's intermediate tables are deleted when it finishes.
    """
    trigger = {"processingTime": pace.every} if pace.every else {"availableNow": True}
    query = (
        stream.writeStream.foreachBatch(scratch_scope()(process_batch))
        .option("checkpointLocation", f"{folder}/progress")
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def is_on_time(local_time: ColumnOrName) -> Column:
    """Check whether a row was loaded within ``LATE_AFTER_DAYS`` days after its event date.

    This uses the row's own load date, so the result does not depend on processing time.
    """
    return F.datediff("loaded_on", F.to_date(local_time)).between(0, LATE_AFTER_DAYS)


def expand_days(days: Iterable[str], before: int = 0, after: int = 0) -> list[str]:
    """Return the distinct ISO dates from ``before`` days before to ``after`` days after each day."""
    offsets = [timedelta(offset) for offset in range(-before, after + 1)]
    return sorted(
        {str(date.fromisoformat(day) + offset) for day in days for offset in offsets}
    )
