"""Parses each campaign's JSON list of transactions (the send requests containing its messages)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from reachmill.errors import SourceError
from reachmill.functions.json_lists import is_json_value, parse_id_list


def listed(campaigns: DataFrame, *extra_columns: str) -> DataFrame:
    """Explode each campaign's transaction IDs, keeping duplicates and any ``extra_columns``."""
    ids = F.explode(_parse_transaction_ids(campaigns)).alias("transaction_id")
    return campaigns.select("campaign_id", *extra_columns, ids)


def explode_ids_with_position(campaigns: DataFrame) -> DataFrame:
    """Explode IDs with a 1-based ordinal; a campaign without IDs gets one row with ordinal 0."""
    ids = F.posexplode_outer(_parse_transaction_ids(campaigns)).alias(
        "position", "transaction_id"
    )
    return campaigns.select("campaign_id", ids).selectExpr(
        "campaign_id", "coalesce(position + 1, 0) AS ordinal", "transaction_id"
    )


def count_listings(txns_df: DataFrame) -> DataFrame:
    """Deduplicate transaction rows, recording the number of occurrences in ``listings``."""
    return txns_df.groupBy(*txns_df.columns).agg(F.expr("count(*) AS listings"))


def owners(txns_df: DataFrame, *group_columns: str) -> DataFrame:
    """Return each transaction's owning campaign and the number of times that campaign lists it.

    When campaigns share a transaction, its messages are attributed to the lowest campaign ID.
    Ownership is resolved separately for each combination of ``group_columns`` values.
    """
    return (
        count_listings(txns_df)
        .groupBy("transaction_id", *group_columns)
        .agg(
            F.expr("min(campaign_id) AS campaign_id"),
            F.expr("min_by(listings, campaign_id) AS listings"),
        )
    )


def find_malformed(campaigns: DataFrame) -> DataFrame:
    """Return campaigns whose transaction list is non-null but not valid JSON."""
    return campaigns.where("transaction_id IS NOT NULL").where(
        ~is_json_value("transaction_id")
    )


def require_well_formed(campaigns: DataFrame) -> None:
    """Raise ``SourceError`` with the lowest affected campaign ID if any list is malformed."""
    count, min_id = (
        find_malformed(campaigns).selectExpr("count(*)", "min(campaign_id)").first()
    )
    if count:
        raise SourceError(
            f"campaign {min_id} has a malformed transaction list ({count} in all are malformed)"
        )


def _parse_transaction_ids(campaigns: DataFrame) -> Column:
    if isinstance(campaigns.schema["transaction_id"].dataType, ArrayType):
        return F.expr("array_compact(CAST(transaction_id AS array<string>))")
    return parse_id_list(F.expr("CAST(transaction_id AS string)"))
