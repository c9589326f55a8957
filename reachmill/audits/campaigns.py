"""Audits that explain missing, ambiguously attributed or restated campaign metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachmill.functions.times import within
from reachmill.operators.graphs import connected_components
from reachmill.operators.joins import join_skewed
from reachmill.operators.rows import union_by_name
from reachmill.period import MonthLike
from reachmill.plans import campaigns, clicks, transactions
from reachmill.plans.month import MonthPlan
from reachmill.settings import DEFAULTS, Settings
from reachmill.sources.tables import SourceLike, Sources


def campaign_drop_reasons(
    spark: SparkSession,
    source: SourceLike,
    month: MonthLike = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """For each campaign sent in the month, return the first rule that excludes it from the reports.

    The outcome is ``reported`` if no rule applies. ``fact_rows`` is the campaign's row count in
    the click fact table.
    """
    plan = MonthPlan(spark, source, month, settings)
    in_month = within("final_datetime", *plan.month.bounds)
    in_scope = plan.window.where(in_month)
    owned_transactions = plan.owned_by(in_scope)
    listed_transactions = transactions.listed(in_scope)
    ids_with_messages = (
        plan.messages_of(listed_transactions)[0].select("transaction_id").distinct()
    )

    def filter_with_messages(df: DataFrame) -> DataFrame:
        return join_skewed(df, ids_with_messages, "transaction_id", "left_semi")

    sent_campaigns = plan.all_campaigns.where(in_month)
    is_finalised = campaigns.is_finalised_this_year(plan.month).alias("finalised")
    link_counts = clicks.with_link_counts(in_scope, plan.distinct_links)
    rule_inputs = union_by_name(
        [
            sent_campaigns.select("campaign_id", is_finalised),
            in_scope.selectExpr("campaign_id", "true AS traceable"),
            link_counts.select("campaign_id", "link_rows"),
            filter_with_messages(listed_transactions).selectExpr(
                "campaign_id", "true AS lists"
            ),
            filter_with_messages(owned_transactions).selectExpr(
                "campaign_id", "true AS owns"
            ),
            plan.deliveries_of(owned_transactions).select("campaign_id", "listings"),
            plan.month_campaigns.selectExpr("campaign_id", "true AS on_channel"),
            plan.reported_campaigns.selectExpr("campaign_id", "true AS dated"),
        ]
    )
    outcome = """CASE
        WHEN max(finalised) IS NOT TRUE THEN 'outside_window'
        WHEN max(traceable) IS NULL THEN 'incomplete'
        WHEN max(link_rows) IS NULL THEN 'no_link'
        WHEN max(lists) IS NULL THEN 'no_message'
        WHEN max(owns) IS NULL THEN 'messages_owned_elsewhere'
        WHEN sum(listings) IS NULL THEN 'no_receipt'
        WHEN max(on_channel) IS NULL THEN 'other_channel'
        WHEN max(dated) IS NULL THEN 'no_dated_content'
        ELSE 'reported' END AS outcome"""
    fact_rows = "coalesce(sum(listings) * max(link_rows), 0) AS fact_rows"
    return rule_inputs.groupBy("campaign_id").agg(F.expr(outcome), F.expr(fact_rows))


def late_click_restatement(
    spark: SparkSession,
    source: SourceLike,
    month: MonthLike = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compare each content item's monthly row and click counts before and after late-arriving data.

    The baseline is the data as of the scheduled run date. Counts can also decrease, when a late
    receipt in the primary store supersedes one from the fallback store.
    """
    current_plan = MonthPlan(spark, source, month, settings)
    baseline_plan = MonthPlan(
        spark,
        current_plan.sources.as_of(current_plan.month.run_date),
        current_plan.month,
        settings,
    )
    reported_campaigns = current_plan.reported_campaigns
    owned_transactions = current_plan.owned_by(reported_campaigns)
    snapshots = union_by_name(
        plan.exposure_of(reported_campaigns, owned_transactions)
        .groupBy("campaign_id")
        .agg(
            F.expr(f"sum(fact_rows) AS rows_{suffix}"),
            F.expr(f"sum(clicks) AS clicks_{suffix}"),
        )
        for suffix, plan in (("then", baseline_plan), ("now", current_plan))
    )
    metric_cols = ["rows_then", "rows_now", "clicks_then", "clicks_now"]
    return (
        snapshots.join(reported_campaigns, "campaign_id")
        .groupBy("service_name", "campaign_content_id")
        .agg(*(F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in metric_cols))
        .withColumn(
            "restated", F.expr("rows_then != rows_now OR clicks_then != clicks_now")
        )
    )


def campaign_families(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Group campaigns that are transitively connected by shared transactions or UTM sources.

    Within such a family, the reports cannot reliably attribute messages and clicks to a campaign.
    Each family is identified by its lowest campaign ID.
    """
    return assign_campaign_families(
        campaigns.normalise(Sources.of(spark, source)["campaigns"])
    )


def assign_campaign_families(all_campaigns: DataFrame) -> DataFrame:
    """Assign families by connected component. An isolated campaign forms a family of size 1."""
    transaction_edges = transactions.listed(all_campaigns).selectExpr(
        "campaign_id", "concat('transaction ', transaction_id) AS tie"
    )
    utm_edges = all_campaigns.where("campaign_utmsource != ''").selectExpr(
        "campaign_id", "concat('source ', campaign_utmsource) AS tie"
    )
    components = connected_components(
        transaction_edges.unionByName(utm_edges), "campaign_id", "tie"
    )
    family_sizes = components.groupBy("component").agg(
        F.expr("count(*) AS family_size")
    )
    return (
        all_campaigns.select("campaign_id")
        .join(join_skewed(components, family_sizes, "component"), "campaign_id", "left")
        .selectExpr(
            "campaign_id",
            "coalesce(component, campaign_id) AS family_id",
            "coalesce(family_size, 1) AS family_size",
        )
    )
