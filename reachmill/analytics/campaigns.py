"""Campaign, channel and template performance.

Unlike the monthly reports, these jobs count messages rather than fact rows, so multiple links do
not inflate a campaign's counts. They cover the year-to-date window ending with ``month``.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachmill.functions.rates import wilson_interval
from reachmill.functions.text import NOT_FOUND
from reachmill.functions.times import month_start, within
from reachmill.operators.hot_keys import Hot
from reachmill.operators.joins import join_skewed, with_lookup_names
from reachmill.operators.ordered import trailing_sum
from reachmill.period import MonthLike
from reachmill.plans import audience, campaigns, content
from reachmill.plans.messages import NOT_REJECTED
from reachmill.plans.month import MonthPlan
from reachmill.settings import DEFAULTS, Settings
from reachmill.sources.tables import SourceLike
from reachmill.sources.workspace import materialize

FATIGUE_WINDOW = timedelta(days=30)
FATIGUE_MAX_BUCKET = 10


def message_outcomes(
    spark: SparkSession,
    source: SourceLike,
    month: MonthLike = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return one row per campaign and message, with its status and whether any link was clicked."""
    return MonthPlan(spark, source, month, settings).message_outcomes


def campaign_funnel(
    spark: SparkSession,
    source: SourceLike,
    month: MonthLike = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return each campaign's send-to-click funnel and its rank by clicks within its department."""
    plan = MonthPlan(spark, source, month, settings)
    lookup_spec = {"department_name": ("campaign_department_id", "departments")}
    departments = with_lookup_names(plan.window, plan.sources["lookups"], lookup_spec)
    return compute_funnel(
        plan.message_outcomes,
        departments.select("campaign_id", *lookup_spec).fillna(NOT_FOUND),
    )


def compute_funnel(outcomes: DataFrame, departments: DataFrame) -> DataFrame:
    """Aggregate outcomes into funnels; ``departments`` holds each campaign's department name."""
    counts = outcomes.groupBy("campaign_id").agg(
        F.expr("count(*) AS messages"),
        F.expr("count(DISTINCT uid) AS recipients"),
        F.expr("count_if(status = 'Rejected') AS rejected"),
        F.expr("count_if(status IN ('Delivered', 'Seen')) AS delivered"),
        F.expr("count_if(status = 'Seen') AS seen"),
        F.expr("sum(clicked) AS clicked"),
    )
    funnels = materialize(departments.join(counts, "campaign_id"))
    # Rank only distinct click totals, so window partitions stay small even for a huge department.
    rank_key = ["department_name", "clicked"]
    rank_offset = (
        "sum(count) OVER (PARTITION BY department_name ORDER BY clicked DESC) - count"
    )
    ranks = (
        funnels.groupBy(*rank_key)
        .count()
        .selectExpr(*rank_key, f"1 + {rank_offset} AS department_rank")
    )
    return join_skewed(funnels, ranks, rank_key).selectExpr(
        *funnels.columns,
        "delivered / messages AS delivery_rate",
        "clicked / messages AS click_share",
        "department_rank",
    )


def channel_trend_monthly(
    spark: SparkSession,
    source: SourceLike,
    month: MonthLike = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return monthly volume, new recipients and click rate per channel and service."""
    plan = MonthPlan(spark, source, month, settings)
    return compute_monthly_trend(
        plan.message_outcomes.where(f"year(sent_at) = {plan.month.year}")
    )


def compute_monthly_trend(outcomes: DataFrame) -> DataFrame:
    """Aggregate outcomes into monthly trends. Window partitions hold one row per month."""
    series_key = ["channel_name", "service_name"]
    first_month = "min(send_month) OVER (PARTITION BY channel_name, service_name, uid)"
    monthly_stats = (
        outcomes.groupBy(*series_key, month_start("sent_at").alias("send_month"), "uid")
        .agg(F.expr("count(*) AS messages"), F.expr("sum(clicked) AS clicked"))
        .withColumn("is_new", F.expr(f"send_month = {first_month}"))
        .groupBy(*series_key, "send_month")
        .agg(
            F.expr("sum(messages) AS messages"),
            F.expr("count(*) AS recipients"),
            F.expr("count_if(is_new) AS new_recipients"),
            F.expr("sum(clicked) / sum(messages) AS click_share"),
        )
    )
    window_spec = "OVER (PARTITION BY channel_name, service_name ORDER BY send_month)"
    is_consecutive = f"lag(send_month) {window_spec} = add_months(send_month, -1)"
    return monthly_stats.selectExpr(
        *(*series_key, "send_month", "messages", "recipients", "new_recipients"),
        f"sum(new_recipients) {window_spec} AS recipients_to_date",
        "click_share",
        f"IF({is_consecutive}, lag(click_share) {window_spec}, NULL) AS previous_click_share",
        f"IF({is_consecutive}, messages - lag(messages) {window_spec}, NULL) AS message_change",
    )


def engagement_rollup(
    spark: SparkSession,
    source: SourceLike,
    month: MonthLike = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the month's engagement by zone, state and speciality, with subtotals and a total."""
    plan = MonthPlan(spark, source, month, settings)
    outcomes = plan.outcomes_of(
        plan.window.where(within("final_datetime", *plan.month.bounds))
    )
    profiles = audience.load_profiles(plan.sources, "zone", "state", "speciality")
    return compute_regional_rollup(outcomes, profiles, plan.hot_users)


def compute_regional_rollup(
    outcomes: DataFrame, profiles: DataFrame, hot_users: Hot = None
) -> DataFrame:
    """Roll up outcomes by zone, state and speciality.

    Each user belongs to one leaf group, so user counts are additive; campaign counts are not.
    """
    levels = ["zone", "state", "speciality"]
    joined = join_skewed(outcomes, profiles, "uid", "left", hot_users, by="temp_id")
    enriched = joined.fillna(NOT_FOUND, levels)
    grouping_sets = [[*levels, "uid"], [*levels, "campaign_id"]]
    users_and_campaigns = enriched.groupingSets(
        grouping_sets, *levels, "uid", "campaign_id"
    ).agg(F.expr("count(*) AS sent"), F.expr("sum(clicked) AS clicks"))
    leaf_counts = users_and_campaigns.groupBy(*levels, "campaign_id").agg(
        F.expr("sum(sent) FILTER (WHERE uid IS NOT NULL) AS messages"),
        F.expr("count(uid) AS recipients"),
        F.expr("sum(clicks) FILTER (WHERE uid IS NOT NULL) AS clicked"),
        F.expr("count(uid) FILTER (WHERE clicks > 0) AS clickers"),
    )
    totals = leaf_counts.rollup(*levels).agg(
        F.expr(f"{len(levels)} - bit_count(grouping_id()) AS depth"),
        F.expr("count(DISTINCT campaign_id) AS campaigns"),
        *(
            F.sum(name).alias(name)
            for name in ("messages", "recipients", "clicked", "clickers")
        ),
    )
    return totals.where("messages > 0").select(
        "depth", *levels, "messages", "recipients", "campaigns", "clicked", "clickers"
    )


def send_time_response(
    spark: SparkSession,
    source: SourceLike,
    month: MonthLike = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the click rate by channel, send weekday (1 is Monday) and send hour.

    ``lift`` is its ratio to the channel's overall click rate. Rejected messages are excluded.
    """
    return compute_response_by_send_time(
        MonthPlan(spark, source, month, settings).message_outcomes
    )


def compute_response_by_send_time(outcomes: DataFrame) -> DataFrame:
    """Aggregate outcomes into click rate and lift per channel, send weekday and send hour."""
    hourly_stats = (
        outcomes.where(NOT_REJECTED)
        .groupBy(
            "channel_name",
            F.expr("weekday(sent_at) + 1 AS send_weekday"),
            F.expr("hour(sent_at) AS send_hour"),
        )
        .agg(
            F.expr("count(*) AS messages"),
            F.expr("count(DISTINCT campaign_id) AS campaigns"),
            F.expr("sum(clicked) AS clicked"),
        )
    )
    return _with_channel_share(hourly_stats).selectExpr(
        *hourly_stats.columns,
        "clicked / messages AS click_share",
        "try_divide(clicked / messages, channel_share) AS lift",
    )


def template_ranking(
    spark: SparkSession,
    source: SourceLike,
    month: MonthLike = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Test whether each template text performs significantly better or worse than its channel.

    ``verdict`` compares the 95% Wilson interval of its click rate with the channel's click rate.
    """
    plan = MonthPlan(spark, source, month, settings)
    templates = campaigns.with_templates(plan.window, plan.sources["lookups"])
    return evaluate_templates(plan.message_outcomes, templates)


def evaluate_templates(outcomes: DataFrame, templates: DataFrame) -> DataFrame:
    """Compute template verdicts from outcomes; ``templates`` holds each campaign's template text."""
    is_placeholder = F.col("template_content").isin(
        campaigns.MISSING_TEXT, campaigns.MISSING_TEMPLATE_KIND
    )
    valid_templates = templates.select("campaign_id", "template_content").where(
        ~is_placeholder
    )
    template_stats = (
        outcomes.where(NOT_REJECTED)
        .groupBy("campaign_id", "channel_name")
        .agg(F.expr("count(*) AS messages"), F.expr("sum(clicked) AS clicked"))
        .join(valid_templates, "campaign_id")
        .groupBy("channel_name", "template_content")
        .agg(F.expr("sum(messages) AS messages"), F.expr("sum(clicked) AS clicked"))
    )
    lower_bound, upper_bound = wilson_interval("clicked", "messages")
    verdict = """CASE
        WHEN share_low > channel_share THEN 'better'
        WHEN share_high < channel_share THEN 'worse'
        ELSE 'unclear' END"""
    return (
        _with_channel_share(template_stats)
        .withColumns({"share_low": lower_bound, "share_high": upper_bound})
        .withColumn("verdict", F.expr(verdict))
        .drop("channel_share")
    )


def speciality_targeting(
    spark: SparkSession,
    source: SourceLike,
    month: MonthLike = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Count each campaign's messages and clicks inside and outside its content's specialities."""
    plan = MonthPlan(spark, source, month, settings)
    sources = plan.sources
    keyed_campaigns = content.with_item_key(plan.named_campaigns, settings.all_types)
    item_specialities = content.collect_speciality_sets(
        sources["content_terms"], sources["lookups"]
    )
    targets = join_skewed(
        keyed_campaigns,
        content.filter_known_items(item_specialities, sources["content_items"]),
        content.ITEM_KEY,
    )
    profiles = audience.load_profiles(sources, "speciality")
    return evaluate_targeting(plan.message_outcomes, profiles, targets, plan.hot_users)


def evaluate_targeting(
    outcomes: DataFrame, profiles: DataFrame, targets: DataFrame, hot_users: Hot = None
) -> DataFrame:
    """Count on-target and off-target messages and clicks per campaign.

    ``targets`` holds each campaign's target ``specialities`` as an array of names.
    """
    return (
        join_skewed(outcomes, profiles, "uid", "left", hot_users, by="temp_id")
        .groupBy("campaign_id", "speciality")
        .agg(F.expr("count(*) AS messages"), F.expr("sum(clicked) AS clicked"))
        .join(targets.select("campaign_id", "specialities"), "campaign_id")
        .withColumn("hit", F.expr("array_contains(specialities, speciality)"))
        .groupBy("campaign_id")
        .agg(
            F.expr("sum(IF(hit, messages, 0)) AS on_target"),
            F.expr("sum(IF(NOT hit, messages, 0)) AS off_target"),
            F.expr("sum(IF(hit IS NULL, messages, 0)) AS unknown_target"),
            F.expr("sum(IF(hit, clicked, 0)) AS on_target_clicked"),
            F.expr("sum(IF(NOT hit, clicked, 0)) AS off_target_clicked"),
        )
    )


def message_fatigue(
    spark: SparkSession,
    source: SourceLike,
    month: MonthLike = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the click rate by the user's message count in the prior 30 days, capped at 10."""
    return compute_fatigue(MonthPlan(spark, source, month, settings).message_outcomes)


def compute_fatigue(outcomes: DataFrame) -> DataFrame:
    """Compute fatigue from outcomes. Messages with the same timestamp do not count as prior."""
    sends = materialize(
        outcomes.where(f"uid != 0 AND {NOT_REJECTED}")
        .groupBy("uid", "sent_at", "channel_name")
        .agg(F.expr("count(*) AS messages"), F.expr("sum(clicked) AS clicked"))
    )
    prior_messages = F.expr(
        f"CAST(least(in_span, {FATIGUE_MAX_BUCKET}) AS int) AS prior_messages"
    )
    return (
        trailing_sum(
            sends, "uid", "sent_at", "messages", FATIGUE_WINDOW, own_time=False
        )
        .groupBy("channel_name", prior_messages)
        .agg(
            F.expr("sum(messages) AS messages"),
            F.expr("count(DISTINCT uid) AS recipients"),
            F.expr("sum(clicked) AS clicked"),
        )
        .withColumn("click_share", F.expr("clicked / messages"))
    )


def repeated_promotions(
    spark: SparkSession,
    source: SourceLike,
    month: MonthLike = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Find content that was resent to the same users, with clicks on first and repeat messages.

    A message is a repeat if its user had already received that content at an earlier time.
    """
    return repeats(MonthPlan(spark, source, month, settings).message_outcomes)


def repeats(outcomes: DataFrame) -> DataFrame:
    """Count first and repeat messages and their clicks per item, using only aggregations."""
    item_key = ["service_name", "campaign_content_id"]
    per_user = (
        outcomes.where(f"uid != 0 AND campaign_content_id != 0 AND {NOT_REJECTED}")
        .groupBy(*item_key, "uid", "sent_at")
        .agg(F.expr("count(*) AS messages"), F.expr("sum(clicked) AS clicked"))
        .groupBy(*item_key, "uid")
        .agg(
            F.expr("min_by(messages, sent_at) AS first_messages"),
            F.expr("min_by(clicked, sent_at) AS first_clicked"),
            F.expr("sum(messages) - min_by(messages, sent_at) AS repeat_messages"),
            F.expr("sum(clicked) - min_by(clicked, sent_at) AS repeat_clicked"),
        )
    )
    count_cols = (
        "first_messages",
        "first_clicked",
        "repeat_messages",
        "repeat_clicked",
    )
    per_item = per_user.groupBy(*item_key).agg(
        F.expr("count(*) AS recipients"),
        F.expr("count_if(repeat_messages > 0) AS repeat_recipients"),
        *(F.sum(name).alias(name) for name in count_cols),
    )
    return per_item.where("repeat_recipients > 0")


def _with_channel_share(group_stats: DataFrame) -> DataFrame:
    """Add each channel's overall click rate as ``channel_share``.

    Window partitions stay small: at most one row per hour of the week or per lookup template.
    """
    window_spec = "OVER (PARTITION BY channel_name)"
    click_rate = f"sum(clicked) {window_spec} / sum(messages) {window_spec}"
    return group_stats.withColumn("channel_share", F.expr(click_rate))
