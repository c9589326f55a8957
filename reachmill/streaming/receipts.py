"""Streaming jobs over delivery receipts."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachmill.functions.codes import DELIVERED, REJECTED, SEEN, SENT
from reachmill.functions.times import hour_start, interval
from reachmill.operators.changes import diff_snapshots, latest
from reachmill.operators.rows import drop_null_rows, first_per_key, union_by_name
from reachmill.operators.tiers import FALLBACK, PRIMARY
from reachmill.plans import messages
from reachmill.sources.batches import BatchTable, id_bucket
from reachmill.sources.tables import SourceLike, Sources
from reachmill.sources.upserts import upsert
from reachmill.sources.workspace import materialize, resolve_output_folder
from reachmill.streaming.runner import CATCH_UP_PACE, Pace, is_on_time, run

RECEIPT_TIMEOUT = timedelta(hours=24)

_STATUS_SCHEMA = """
    temp_id bigint, status string, uid bigint, channel string, store string, standing int,
    bucket int"""
_TIMES_SCHEMA = (
    "temp_id bigint, sent_at timestamp_ntz, answered_at timestamp_ntz, bucket int"
)
_DEADLINES_SCHEMA = "temp_id bigint, due_at timestamp_ntz, day date"
_ALERTS_SCHEMA = "temp_id bigint, sent_at timestamp_ntz, due_at timestamp_ntz, deleted boolean, bucket int"
_ALERT_KEY = ["temp_id", "sent_at"]
_HOURLY_SCHEMA = (
    "hour_start timestamp_ntz, primary_receipts bigint, fallback_receipts bigint"
)


def stream_best_status(
    spark: SparkSession,
    source: SourceLike,
    out: str | None = None,
    pace: Pace = CATCH_UP_PACE,
) -> DataFrame:
    """Maintain each message's highest-ranked receipt in ``<out>/best_status``.

    Ranking follows the same rules as the monthly job, regardless of arrival order. Each batch
    upserts only the messages whose top receipt changed. An incomplete primary receipt is excluded
    from the result but stays in the table so that it takes precedence over fallback receipts.
    """
    folder = f"{resolve_output_folder(spark, out)}/best_status"
    status_table = BatchTable(spark, f"{folder}/status", _STATUS_SCHEMA, "bucket")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        ranked = messages.rank_receipts(batch_df).withColumn(
            "bucket", id_bucket("temp_id")
        )
        upsert(status_table, batch_id, ranked, "temp_id", _select_top_receipts)

    stream = Sources.of(spark, source).stream("notification_logs", pace.files_per_batch)
    run(stream, folder, process_batch, pace)
    return messages.filter_complete_receipts(
        latest(status_table.read(), "temp_id")
    ).drop("bucket")


def stream_undelivered_alerts(
    spark: SparkSession,
    source: SourceLike,
    out: str | None = None,
    pace: Pace = CATCH_UP_PACE,
) -> DataFrame:
    """Emit one alert for each sent message with no delivery response within 24 hours.

    Timeouts are measured against the latest receipt time seen (the high-water mark), so a stalled
    feed causes no false alerts. An alert is written to ``<out>/undelivered/alerts`` once, when its
    deadline expires. If a receipt loaded later clears the alert or changes its deadline, a
    ``deleted`` tombstone is also written once. Only receipts loaded within seven days count.
    """
    folder = f"{resolve_output_folder(spark, out)}/undelivered"
    times_table = BatchTable(spark, f"{folder}/messages", _TIMES_SCHEMA, "bucket")
    deadlines_table = BatchTable(spark, f"{folder}/deadlines", _DEADLINES_SCHEMA, "day")
    alerts_table = BatchTable(spark, f"{folder}/alerts", _ALERTS_SCHEMA, "bucket")
    event_time_table = BatchTable(spark, f"{folder}/clock", "logged_at timestamp_ntz")
    due_at = F.col("sent_at") + interval(RECEIPT_TIMEOUT)
    bucket = id_bucket("temp_id").alias("bucket")

    def filter_unacknowledged(message_times: DataFrame) -> DataFrame:
        with_deadlines = drop_null_rows(message_times, "sent_at").withColumn(
            "due_at", due_at
        )
        return with_deadlines.where("answered_at IS NULL OR answered_at > due_at")

    def get_max_event_time(batch_id: int) -> str:
        """Return the high-water mark before the batch, as a string to avoid Python time zone shifts."""
        (max_time,) = (
            event_time_table.read(before=batch_id)
            .selectExpr("string(max(logged_at))")
            .first()
        )
        return max_time or "0001-01-01"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        valid_df = drop_null_rows(batch_df, "temp_id", "status").where(
            is_on_time("logged_at")
        )
        receipts = valid_df.select(
            "temp_id",
            F.expr(f"IF(status = {SENT}, logged_at, NULL) AS sent_at"),
            F.expr(
                f"IF(status IN {DELIVERED, REJECTED, SEEN}, logged_at, NULL) AS answered_at"
            ),
            bucket,
        )
        upsert(times_table, batch_id, receipts, "temp_id", _aggregate_message_times)
        pending = filter_unacknowledged(_aggregate_message_times(receipts)).withColumn(
            "day", F.to_date("due_at")
        )
        deadlines_table.write(batch_id, pending)
        event_time_table.write(
            batch_id, valid_df.selectExpr("max(logged_at) AS logged_at")
        )

        previous_time = get_max_event_time(batch_id)
        current_time = get_max_event_time(batch_id + 1)
        deadlines = deadlines_table.read(before=batch_id).where(
            F.col("day").between(previous_time, current_time)
        )
        expired = deadlines.where(F.col("due_at").between(previous_time, current_time))
        affected_ids = materialize(
            union_by_name([receipts, expired]).select("temp_id", bucket).distinct()
        )
        message_times = latest(
            times_table.matching(affected_ids, before=batch_id + 1), "temp_id"
        )
        overdue = filter_unacknowledged(message_times).where(
            F.col("due_at") <= current_time
        )
        previous_alerts = latest(
            alerts_table.matching(affected_ids, before=batch_id), _ALERT_KEY
        )
        alerts_table.write(
            batch_id, diff_snapshots(previous_alerts, overdue, _ALERT_KEY)
        )

    stream = Sources.of(spark, source).stream("notification_logs", pace.files_per_batch)
    run(stream, folder, process_batch, pace)
    return latest(alerts_table.read(), _ALERT_KEY).drop("bucket")


def stream_store_outages(
    spark: SparkSession,
    source: SourceLike,
    out: str | None = None,
    min_receipts: int = 5,
    pace: Pace = CATCH_UP_PACE,
) -> DataFrame:
    """Maintain hourly receipt counts per store and flag primary store outages.

    An hour is an outage if the primary logged nothing and the fallback logged at least
    ``min_receipts``. Every receipt with a timestamp counts, regardless of lateness or load order.
    """
    folder = f"{resolve_output_folder(spark, out)}/store_outages"
    hourly_table = BatchTable(spark, f"{folder}/hours", _HOURLY_SCHEMA)
    indicators = {
        f"{name}_receipts": F.col("store").eqNullSafe(name)
        for name in (PRIMARY, FALLBACK)
    }

    def sum_by_hour(counts: DataFrame) -> DataFrame:
        sum_exprs = (
            F.sum(F.col(name).cast("bigint")).alias(name) for name in indicators
        )
        return counts.groupBy("hour_start").agg(*sum_exprs)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        receipts = drop_null_rows(batch_df, "logged_at").withColumn(
            "hour_start", hour_start("logged_at")
        )
        hourly_table.write(batch_id, sum_by_hour(receipts.withColumns(indicators)))

    stream = Sources.of(spark, source).stream("notification_logs", pace.files_per_batch)
    run(stream, folder, process_batch, pace)
    is_outage = F.expr(f"primary_receipts = 0 AND fallback_receipts >= {min_receipts}")
    return sum_by_hour(hourly_table.read()).withColumn("outage", is_outage)


def _select_top_receipts(ranked: DataFrame) -> DataFrame:
    return first_per_key(ranked, "temp_id", messages.RANKING_COLUMNS)


def _aggregate_message_times(receipts: DataFrame) -> DataFrame:
    return receipts.groupBy("temp_id", "bucket").agg(
        F.expr("min(sent_at) AS sent_at"), F.expr("min(answered_at) AS answered_at")
    )
