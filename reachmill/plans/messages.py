"""Join transactions to messages, and messages to their delivery receipts.

Messages and receipts each have a primary and a fallback store. A message's ``id`` is called
``temp_id`` everywhere else.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachmill.functions.codes import (
    DELIVERED,
    DELIVERY_STATUSES,
    REJECTED,
    SEEN,
    STATUS_PRIORITY,
    decode,
    status_priority,
)
from reachmill.operators.hot_keys import Hot
from reachmill.operators.joins import join_skewed
from reachmill.operators.ranks import Domain
from reachmill.operators.rows import drop_null_rows, first_per_key
from reachmill.operators.tiers import FALLBACK, PRIMARY, prefer_primary
from reachmill.settings import Settings
from reachmill.sources.schemas import get_stage_columns

# Predicate for messages that may have reached their recipient.
NOT_REJECTED = f"status != '{DELIVERY_STATUSES[REJECTED]}'"

_RECEIPT_COLUMNS = ("temp_id", "status", "uid", "channel", "store")

# A receipt's ``standing`` is the sum of these penalties minus its status priority; lower is better.
_FALLBACK_PENALTY = 100
_INCOMPLETE_PENALTY = 10

# Sort order for a message's receipts, best first.
RANKING_COLUMNS = ("standing", "uid", "channel", "status")
Domains = Mapping[str, Domain] | None


def resolve_stored_messages(
    message_rows: DataFrame, hot_transactions: Hot = None
) -> DataFrame:
    """Return each transaction's messages that have a ``created_at`` timestamp.

    Fallback rows are included if a transaction has no primary rows, or one with a null timestamp.
    """
    has_timestamp = F.expr("created_at IS NOT NULL")
    messages = drop_null_rows(message_rows, "transaction_id")
    return prefer_primary(
        messages, "transaction_id", has_timestamp, hot_transactions
    ).where(has_timestamp)


def join_transaction_messages(
    transactions: DataFrame,
    message_rows: DataFrame,
    hot_transactions: Hot = None,
    tasks: int | None = None,
) -> DataFrame:
    """Join each row of ``transactions`` to its message rows from both stores."""
    return join_skewed(
        message_rows,
        transactions,
        "transaction_id",
        hot=hot_transactions,
        by="id",
        tasks=tasks,
    )


def delivery_log(messages: DataFrame, logs: DataFrame, hot: Hot = None) -> DataFrame:
    """Build the delivery log, with one row per message row and complete receipt.

    Fallback receipts are used only for messages with no primary receipt, so even an incomplete
    primary row suppresses them. ``logs`` is read several times, so it should be filtered to the
    relevant messages and materialized.
    """
    preferred = prefer_primary(
        drop_null_rows(logs, "temp_id").select(*_RECEIPT_COLUMNS), "temp_id", hot=hot
    )
    receipts = drop_null_rows(preferred, "status", "uid", "channel")
    keyed_messages = messages.drop("store").withColumn("temp_id", F.col("id"))
    joined = join_skewed(receipts, keyed_messages, "temp_id", hot=hot, by="uid")
    return joined.withColumn("status", decode("status", DELIVERY_STATUSES))


def message_keys(messages: DataFrame) -> DataFrame:
    """Return one row per transaction and message, keeping the lowest campaign ID."""
    grouped = messages.groupBy("transaction_id", F.expr("id AS temp_id"))
    return grouped.agg(F.expr("min(campaign_id) AS campaign_id")).select(
        *get_stage_columns("message_keys")
    )


def best_delivery(messages: DataFrame, best: DataFrame) -> DataFrame:
    """Join each best receipt to the first row of its message.

    The delivery log is the cross product of a message's rows and receipts, so its top row combines
    the top row of each. Ranking them separately keeps the wide rows out of the larger aggregation.
    """
    message_rows = messages.select(
        *get_stage_columns("resolve_messages")
    ).withColumnRenamed("id", "temp_id")
    first_rows = first_per_key(
        message_rows, "temp_id", ["campaign_id", "transaction_id", "created_at"]
    )
    joined = first_rows.join(best, "temp_id").withColumn("id", F.col("temp_id"))
    return joined.select(*get_stage_columns("best_delivery"))


def select_best_receipts_from_log(
    log: DataFrame, settings: Settings, domains: Domains = None
) -> DataFrame:
    """Select the best receipts from a delivery log already filtered by store and completeness."""
    ranked = log.withColumn("standing", -status_priority("status")).select(
        "temp_id", *RANKING_COLUMNS
    )
    score_domain = range(-max(STATUS_PRIORITY.values()), 1)
    return best_receipts(
        ranked, settings, {**(domains or {}), "standing": score_domain}
    )


def rank_receipts(logs: DataFrame) -> DataFrame:
    """Decode receipts and add a ``standing`` score that ranks by store, completeness and status.

    Encoding store precedence in the score lets a single aggregation find the best receipt, and
    lets a stream merge new receipts without retaining superseded ones.
    """
    penalties = F.expr(
        f"IF(store = '{FALLBACK}', {_FALLBACK_PENALTY}, 0)"
        f" + IF(status IS NULL OR uid IS NULL OR channel IS NULL, {_INCOMPLETE_PENALTY}, 0)"
    )
    return (
        logs.where(f"temp_id IS NOT NULL AND store IN ('{PRIMARY}', '{FALLBACK}')")
        .withColumn("status", decode("status", DELIVERY_STATUSES))
        .select(
            *_RECEIPT_COLUMNS, (penalties - status_priority("status")).alias("standing")
        )
    )


def get_candidate_receipts(logs: DataFrame, settings: Settings) -> DataFrame:
    """Return ranked candidates for ``best_receipts`` directly from the source logs."""
    if settings.receipt_per_recipient:
        # Store precedence applies per message, so ranking per recipient cannot resolve it.
        logs = prefer_primary(logs, "temp_id")
    return rank_receipts(logs).drop("store")


def best_receipts(
    ranked: DataFrame, settings: Settings, domains: Domains = None
) -> DataFrame:
    """Select the best receipt per message, or per message and recipient if configured.

    Passing ``domains`` for the ranking columns avoids a sort.
    """
    keys = ["temp_id", "uid"] if settings.receipt_per_recipient else ["temp_id"]
    return filter_complete_receipts(
        first_per_key(ranked, keys, RANKING_COLUMNS, domains)
    )


def filter_complete_receipts(top_receipts: DataFrame) -> DataFrame:
    """Drop incomplete top-ranked receipts, leaving those messages without a best receipt."""
    return drop_null_rows(top_receipts, "status", "uid", "channel").drop("standing")


def aggregate_attempts(logs: DataFrame) -> DataFrame:
    """Return the first attempt time per message, known recipient and channel across both stores.

    An attempt is marked ``failed`` if it was rejected and never delivered or seen.
    """
    valid_logs = drop_null_rows(
        logs, "temp_id", "channel", "status", "logged_at"
    ).where("uid != 0")
    was_delivered = f"bool_or(status IN ({DELIVERED}, {SEEN}))"
    return valid_logs.groupBy("temp_id", "uid", "channel").agg(
        F.expr("min(logged_at) AS attempted_at"),
        F.expr(f"bool_or(status = {REJECTED}) AND NOT {was_delivered} AS failed"),
    )
