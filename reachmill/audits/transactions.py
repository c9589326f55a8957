"""Checks that campaign transaction lists are well-formed and resolve to messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachmill.operators.tiers import FALLBACK, PRIMARY
from reachmill.period import MonthLike
from reachmill.plans import campaigns, transactions
from reachmill.plans.month import MonthPlan
from reachmill.settings import DEFAULTS, Settings
from reachmill.sources.tables import SourceLike


def transaction_list_check(
    spark: SparkSession,
    source: SourceLike,
    month: MonthLike = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Find campaigns whose transaction list is not valid JSON.

    ``blocks_run`` flags those in scope for the monthly run. When ``strict_transaction_lists`` is
    enabled, any such campaign fails this job, just as it would fail the run.
    """
    plan = MonthPlan(spark, source, month, settings)
    if settings.strict_transaction_lists:
        transactions.require_well_formed(plan.window)
    is_in_scope = campaigns.is_in_reporting_window(plan.month, settings) & F.isnotnull(
        "campaign_utmsource"
    )
    return transactions.find_malformed(plan.all_campaigns).select(
        "campaign_id",
        F.expr("transaction_id AS final_request_id"),
        is_in_scope.eqNullSafe(True).alias("blocks_run"),
    )


def unresolved_transactions(
    spark: SparkSession,
    source: SourceLike,
    month: MonthLike = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """The listed transactions that are absent from the primary store or incomplete in it.

    ``recovered_messages`` counts the messages that only the fallback store has with a date.
    """
    plan = MonthPlan(spark, source, month, settings)
    return find_primary_gaps(
        plan.listed_transactions, plan.sources["notification_temp"]
    )


def find_primary_gaps(listed_transactions: DataFrame, messages: DataFrame) -> DataFrame:
    """Find primary store gaps for (campaign, transaction) pairs, given both stores' messages."""
    message_flags = messages.groupBy("transaction_id", "id").agg(
        F.expr(
            f"bool_or(store = '{PRIMARY}' AND created_at IS NOT NULL) AS in_primary"
        ),
        F.expr(f"bool_or(store = '{PRIMARY}' AND created_at IS NULL) AS undated"),
        F.expr(
            f"bool_or(store = '{FALLBACK}' AND created_at IS NOT NULL) AS in_fallback"
        ),
    )
    transaction_stats = message_flags.groupBy("transaction_id").agg(
        F.expr("bool_or(undated) AS incomplete"),
        F.expr("count_if(in_primary) AS primary_messages"),
        F.expr("count_if(in_fallback AND NOT in_primary) AS recovered_messages"),
    )
    return (
        listed_transactions.groupBy("transaction_id")
        .agg(F.expr("count(DISTINCT campaign_id) AS campaigns"))
        .join(transaction_stats, "transaction_id", "left")
        .fillna({"incomplete": False, "primary_messages": 0, "recovered_messages": 0})
        .where("incomplete OR primary_messages = 0")
        .withColumn("reason", F.expr("IF(incomplete, 'incomplete', 'absent')"))
        .select(
            "transaction_id",
            "reason",
            "campaigns",
            "primary_messages",
            "recovered_messages",
        )
    )
