"""Attribution and lift analyses. Unlike the monthly reports, these jobs depend on event order."""

from collections.abc import Mapping
from datetime import timedelta

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachmill.functions.times import interval, to_local, whole_seconds
from reachmill.operators.hot_keys import detect_hot_keys
from reachmill.operators.joins import join_skewed
from reachmill.operators.ordered import asof_join, with_previous_value, running_sum
from reachmill.operators.rows import (
    drop_null_rows,
    first_per_key,
    create_small_dataframe,
    union_by_name,
)
from reachmill.period import MonthLike
from reachmill.plans import clicks, content
from reachmill.plans.messages import NOT_REJECTED
from reachmill.plans.month import MonthPlan
from reachmill.settings import DEFAULTS, Settings
from reachmill.sources.tables import SourceLike
from reachmill.sources.workspace import materialize

# Maximum time after a send within which a click or a read is attributed to it.
ATTRIBUTION_WINDOW = timedelta(days=7)

_REMOVAL_SCHEMA = """
    channel_name string, touches bigint, base_probability double, probability_without double"""


def click_attribution(
    spark: SparkSession,
    source: SourceLike,
    month: MonthLike = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Attribute each recipient's visit to their latest message with that link in the prior 7 days.

    Rejected messages get no credit. Unattributed visits have null attribution columns.
    """
    plan = MonthPlan(spark, source, month, settings)
    visits = clicks.deduplicate_user_visits(plan.sources["short_url_visits"])
    clicked_at = to_local("visited_at", settings.utc_offset_minutes).alias("clicked_at")
    local_time_visits = visits.select("short_url_id", "uid", clicked_at)
    return attribute_visits(local_time_visits, plan.sent_messages, plan.distinct_links)


def attribute_visits(visits: DataFrame, sent: DataFrame, links: DataFrame) -> DataFrame:
    """Apply last-touch attribution, joining messages only to links their recipient visited."""
    visit_key = ["short_url_id", "uid"]
    recipient_key = ["uid", "campaign_utmsource"]
    message_cols = ["campaign_id", "temp_id", "channel_name"]
    sends = sent.selectExpr(
        *recipient_key, "sent_at", *message_cols, f"NOT ({NOT_REJECTED}) AS rejected"
    )
    deduped_sends = first_per_key(
        sends, [*recipient_key, "sent_at"], ["rejected", *message_cols]
    )
    link_sources = links.selectExpr("shorturl_id AS short_url_id", "campaign_utmsource")
    visited_links = join_skewed(
        visits.select(*visit_key).distinct(), link_sources, "short_url_id"
    )
    candidates = materialize(
        join_skewed(deduped_sends, visited_links, recipient_key).drop(
            "campaign_utmsource"
        )
    )

    recipient_visits = join_skewed(
        visits, candidates.select(*visit_key).distinct(), visit_key, "left_semi"
    )
    eligible_sends = candidates.where("NOT rejected").select(
        *visit_key, "sent_at", *message_cols
    )
    probes = materialize(recipient_visits)
    attributed = asof_join(
        probes, eligible_sends, visit_key, "clicked_at", "sent_at", ATTRIBUTION_WINDOW
    )
    delay = whole_seconds("sent_at", "clicked_at").alias("delay_seconds")
    return attributed.select(*visit_key, "clicked_at", *message_cols, delay)


def time_to_click(
    spark: SparkSession,
    source: SourceLike,
    month: MonthLike = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the exact distribution of seconds from send to first click for each campaign."""
    return compute_delay_distribution(click_attribution(spark, source, month, settings))


def compute_delay_distribution(attributed: DataFrame) -> DataFrame:
    """Compute delay quantiles from a histogram, which has at most one bin per second of a week."""
    histogram = (
        drop_null_rows(attributed, "campaign_id")
        .groupBy("campaign_id", "temp_id")
        .agg(F.expr("min(delay_seconds) AS delay"))
        .groupBy("campaign_id", "delay")
        .agg(F.expr("count(*) AS messages"))
    )
    cumulative = histogram.selectExpr(
        "*",
        "sum(messages) OVER (PARTITION BY campaign_id ORDER BY delay) AS so_far",
        "sum(messages) OVER (PARTITION BY campaign_id) AS total",
    )
    return cumulative.groupBy("campaign_id").agg(
        F.expr("sum(messages) AS clicked_messages"),
        F.expr("sum(IF(delay <= 3600, messages, 0)) AS within_hour"),
        F.expr("sum(IF(delay <= 86400, messages, 0)) AS within_day"),
        F.expr("min(delay) FILTER (WHERE so_far * 2 >= total) AS median_seconds"),
        F.expr("min(delay) FILTER (WHERE so_far * 10 >= total * 9) AS p90_seconds"),
        F.expr("sum(delay * messages) / sum(messages) AS mean_seconds"),
    )


def campaign_read_lift(
    spark: SparkSession,
    source: SourceLike,
    month: MonthLike = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compare recipients' reads of each campaign's item in the week before and after the send."""
    plan = MonthPlan(spark, source, month, settings)
    keyed_campaigns = content.with_item_key(plan.named_campaigns, settings.all_types)
    item_campaigns = content.filter_known_items(
        keyed_campaigns, plan.sources["content_items"]
    )
    sent = content.with_item_key(plan.sent_by(item_campaigns), settings.all_types)
    return compute_read_lift(
        sent,
        content.extract_page_views(plan.sources["user_activities"], settings.all_types),
    )


def compute_read_lift(sent: DataFrame, views: DataFrame) -> DataFrame:
    """Compute read lift from page views; ``sent`` must include the promoted item's key."""
    user_item_key = ["uid", *content.ITEM_KEY]
    recipients = materialize(
        sent.select("campaign_id", "sent_at", *user_item_key).distinct()
    )
    read_counts = count_reads_before_after_send(recipients, views)
    combined = union_by_name(
        [recipients.selectExpr("campaign_id", "uid != 0 AS known"), read_counts]
    )
    return combined.groupBy("campaign_id").agg(
        F.expr("count_if(known) AS recipients"),
        F.expr("coalesce(sum(before), 0) AS reads_before"),
        F.expr("coalesce(sum(after), 0) AS reads_after"),
        F.expr("count_if(before > 0) AS readers_before"),
        F.expr("count_if(after > 0) AS readers_after"),
    )


def holdout_lift(
    spark: SparkSession,
    source: SourceLike,
    month: MonthLike = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compare the read rate of each campaign's recipients with that of its holdout group.

    Holdouts are assigned at random, so ``lift``, the difference between the shares that read the
    item within a week of the send, is the campaign's causal effect. A holdout user who was messaged
    anyway counts as a recipient. Campaigns with no recipients or no controls are excluded.
    """
    plan = MonthPlan(spark, source, month, settings)
    holdout_campaigns = (
        plan.sources["campaign_holdouts"].select("campaign_id").distinct()
    )
    return (
        build_experiment_groups(
            plan, plan.named_campaigns.join(holdout_campaigns, "campaign_id")
        )
        .groupBy("campaign_id")
        .agg(
            F.expr("sum(treated) AS recipients"),
            F.expr("sum(treated * has_read) AS recipient_readers"),
            F.expr("sum(1 - treated) AS controls"),
            F.expr("sum((1 - treated) * has_read) AS control_readers"),
        )
        .where("controls > 0")
        .withColumn(
            "lift",
            F.expr("recipient_readers / recipients - control_readers / controls"),
        )
    )


def build_experiment_groups(plan: MonthPlan, campaigns: DataFrame) -> DataFrame:
    """Return the treatment and control users of each given campaign that promoted an item.

    ``treated`` is 1 for a recipient, and ``has_read`` is 1 if the user read the item within a week.
    """
    content_types = plan.settings.all_types
    sources = plan.sources
    keyed_campaigns = content.with_item_key(campaigns, content_types)
    sent = plan.sent_by(
        content.filter_known_items(keyed_campaigns, sources["content_items"])
    )
    send_cols = ["campaign_id", "sent_at", *content.ITEM_KEY]
    member_key = ["campaign_id", "uid"]
    known_user_sends = content.with_item_key(sent, content_types).where("uid != 0")
    recipients = materialize(
        known_user_sends.selectExpr(*send_cols, "uid", "1L AS treated").distinct()
    )

    holdouts = sources["campaign_holdouts"].where("uid != 0").distinct()
    untreated = holdouts.join(recipients, member_key, "left_anti").selectExpr(
        "*", "0L AS treated"
    )
    controls = join_skewed(
        untreated, recipients.select(*send_cols).distinct(), "campaign_id"
    )
    groups = materialize(union_by_name([recipients, controls]))
    read_counts = count_reads_before_after_send(
        groups, content.extract_page_views(sources["user_activities"], content_types)
    )
    outcomes = groups.join(read_counts, member_key, "left")
    return outcomes.selectExpr(
        *member_key, "sent_at", "treated", "IF(after > 0, 1L, 0L) AS has_read"
    )


def count_reads_before_after_send(recipients: DataFrame, views: DataFrame) -> DataFrame:
    """Count reads ``before`` and ``after`` each campaign's send, per recipient who ever read its item.

    To avoid a range join of sends and reads, a running count of the user's reads of the item is
    evaluated a week before the send, at the send and a week after it, and then differenced.
    """
    user_item_key = ["uid", *content.ITEM_KEY]
    recipient_items = recipients.select(*user_item_key).distinct()
    valid_views = drop_null_rows(views, "occurred_at")
    hot_keys = detect_hot_keys(views, user_item_key)
    reads = materialize(
        join_skewed(
            valid_views,
            recipient_items,
            user_item_key,
            "left_semi",
            hot_keys,
            by="occurred_at",
        ).distinct()
    )
    sent_at = F.col("sent_at")
    window_length = interval(ATTRIBUTION_WINDOW)
    boundaries = F.posexplode(
        F.array(sent_at - window_length, sent_at, sent_at + window_length)
    )
    probes = join_skewed(
        recipients, reads.select(*user_item_key).distinct(), user_item_key, "left_semi"
    ).select(
        "campaign_id",
        *user_item_key,
        boundaries.alias("mark", "occurred_at"),
        F.expr("0 AS reads"),
    )
    timeline = materialize(union_by_name([probes, reads.withColumn("reads", F.lit(1))]))
    cumulative = running_sum(
        timeline, user_item_key, "occurred_at", slice_of=None, value="reads"
    )
    boundary_counts = drop_null_rows(cumulative, "mark")
    at_start, at_send, at_end = (
        f"max(sum_before) FILTER (WHERE mark = {i})" for i in range(3)
    )
    return boundary_counts.groupBy("campaign_id", "uid").agg(
        F.expr(f"{at_send} - {at_start} AS before"),
        F.expr(f"{at_end} - {at_send} AS after"),
    )


def channel_removal_effect(
    spark: SparkSession,
    source: SourceLike,
    month: MonthLike = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute the relative drop in click probability when a channel is removed from user paths.

    A path is a user's messages up to a click, or up to their last message. The paths define a
    Markov chain over channels, so a channel also gets credit for assisted clicks.
    """
    return compute_removal_effects(
        MonthPlan(spark, source, month, settings).message_outcomes
    )


def compute_removal_effects(outcomes: DataFrame) -> DataFrame:
    """Count transitions on the cluster, then solve the small Markov chain on the driver."""
    # Safe to collect: channel names come from the lookups, so this is a few dozen rows at any scale.
    count_rows = count_channel_transitions(outcomes).collect()
    transitions = {(row.origin, row.channel_name): row.steps for row in count_rows}
    channels = sorted({row.channel_name for row in count_rows})
    touch_counts = dict.fromkeys(channels, 0)
    click_counts = dict.fromkeys(channels, 0)
    for row in count_rows:
        touch_counts[row.channel_name] += row.steps
        click_counts[row.channel_name] += row.clicks

    def probability_without(excluded: str | None) -> float:
        return _compute_click_probability(
            [c for c in channels if c != excluded],
            transitions,
            touch_counts,
            click_counts,
        )

    rows = [
        (
            channel,
            touch_counts[channel],
            probability_without(None),
            probability_without(channel),
        )
        for channel in channels
    ]
    return create_small_dataframe(
        outcomes.sparkSession, rows, _REMOVAL_SCHEMA
    ).withColumn(
        "removal_effect",
        F.expr("1 - try_divide(probability_without, base_probability)"),
    )


def count_channel_transitions(outcomes: DataFrame) -> DataFrame:
    """Count transitions (``steps``) into each channel by ``origin``, null at the start of a path.

    Summing ``clicks`` for a channel gives the number of paths that end in a click on it. A
    campaign's messages to a user share a channel, so they are aggregated rather than sorted.
    """
    sends = materialize(
        outcomes.where(f"uid != 0 AND {NOT_REJECTED}")
        .groupBy("uid", "sent_at", "campaign_id", "channel_name")
        .agg(
            F.expr("count(*) AS messages"),
            F.expr("sum(clicked) AS clicked"),
            F.expr("max_by(clicked, temp_id) AS last_clicked"),
        )
    )
    exit_state = F.expr("struct(IF(last_clicked = 0, channel_name, NULL) AS channel)")
    transitions_expr = """stack(3,
        previous.channel, 1L, clicked,
        NULL, clicked - last_clicked, 0L,
        channel_name, messages - 1 - clicked + last_clicked, 0L) AS (origin, steps, clicks)"""
    return (
        with_previous_value(sends, "uid", ["sent_at", "campaign_id"], exit_state)
        .selectExpr("channel_name", transitions_expr)
        .groupBy("origin", "channel_name")
        .agg(F.expr("sum(steps) AS steps"), F.expr("sum(clicks) AS clicks"))
    )


def _compute_click_probability(
    channels: list[str],
    transitions: Mapping[tuple[str | None, str], int],
    touch_counts: Mapping[str, int],
    click_counts: Mapping[str, int],
) -> float:
    """Return the probability that a path ends in a click without leaving ``channels``."""
    if not channels:
        return 0.0
    count_matrix = np.array(
        [[transitions.get((a, b), 0) for b in channels] for a in channels]
    )
    outflow = np.diag([touch_counts[channel] for channel in channels])
    click_probs = np.linalg.solve(
        outflow - count_matrix, [click_counts[channel] for channel in channels]
    )
    num_paths = sum(
        count for (origin, _), count in transitions.items() if origin is None
    )
    return float(
        np.dot([transitions.get((None, c), 0) for c in channels], click_probs)
        / num_paths
    )
