"""Point-in-time audience history, built from dated snapshots in ``<out>/audience_history``.

Each snapshot is written as a batch of the ``users`` table, containing only inserts, updates and
deletes. A batch is committed once its date is written to the ``snapshots`` table, so an interrupted
run leaves the history unchanged.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reachmill.errors import SourceError
from reachmill.operators.changes import diff_snapshots, latest
from reachmill.operators.rows import create_small_dataframe
from reachmill.plans.audience import load_audience
from reachmill.sources.batches import BatchTable
from reachmill.sources.tables import SourceLike, Sources

_TRACKED_COLUMNS = ("speciality", "usertype", "state")
_USERS_SCHEMA = """
    uid bigint, speciality string, usertype string, state string, deleted boolean,
    valid_from date"""


def record_audience(
    spark: SparkSession, source: SourceLike, out: str, snapshot_date: date
) -> DataFrame:
    """Record the source audience as a dated snapshot and return the updated history."""
    apply_snapshot(load_audience(Sources.of(spark, source)), out, snapshot_date)
    return audience_versions(spark, out)


def apply_snapshot(snapshot: DataFrame, out: str, snapshot_date: date) -> None:
    """Diff a snapshot (one row per ``uid``) against the latest state and write the changes.

    Snapshots must be applied in chronological order. Reapplying an identical snapshot for an
    already recorded date is a no-op.
    """
    spark = snapshot.sparkSession
    users, snapshots = _open_tables(spark, out)
    applied_dates = _get_applied_dates(snapshots)
    changes = diff_snapshots(audience_as_of(spark, out, snapshot_date), snapshot, "uid")
    if snapshot_date in applied_dates:
        if not changes.isEmpty():
            raise SourceError(
                f"another audience has been recorded for {snapshot_date} already"
            )
    elif applied_dates and snapshot_date < max(applied_dates):
        raise SourceError(
            f"the snapshot of {snapshot_date} is older than that of {max(applied_dates)}"
        )
    else:
        users.write(
            len(applied_dates), changes.withColumn("valid_from", F.lit(snapshot_date))
        )
        snapshots.write(
            len(applied_dates),
            create_small_dataframe(spark, [(snapshot_date,)], snapshots.schema),
        )


def audience_versions(spark: SparkSession, out: str) -> DataFrame:
    """Return each user's history as SCD Type 2 rows, valid over ``[valid_from, valid_to)``."""
    valid_to = F.lead("valid_from").over(
        Window.partitionBy("uid").orderBy("valid_from")
    )
    versions = (
        _read_history(spark, out).withColumn("valid_to", valid_to).where("NOT deleted")
    )
    return versions.select("uid", "valid_from", "valid_to", *_TRACKED_COLUMNS)


def audience_as_of(spark: SparkSession, out: str, as_of: date) -> DataFrame:
    """Return the audience from the latest snapshot on or before ``as_of``."""
    history = _read_history(spark, out).where(F.col("valid_from") <= as_of)
    return latest(history.drop("valid_from"), "uid")


def _read_history(spark: SparkSession, out: str) -> DataFrame:
    users, snapshots = _open_tables(spark, out)
    return users.read(before=len(_get_applied_dates(snapshots)))


def _get_applied_dates(snapshots: BatchTable) -> list[date]:
    return [row.taken_on for row in snapshots.read().collect()]


def _open_tables(spark: SparkSession, out: str) -> tuple[BatchTable, BatchTable]:
    base_path = f"{out}/audience_history"
    users = BatchTable(spark, f"{base_path}/users", _USERS_SCHEMA)
    return users, BatchTable(spark, f"{base_path}/snapshots", "taken_on date")
