"""Click propensity and rejection risk models for messages.

Both models use only features known before the message's period began. Training and scoring rows
are therefore built the same way, and no label leaks into its own features.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachmill.functions.times import (
    midnight,
    month_start,
    months_apart,
    to_local,
    week_start,
)
from reachmill.models.training import (
    predict_probability,
    compute_ranking_metrics,
    report_metrics,
)
from reachmill.operators.hot_keys import detect_hot_keys
from reachmill.operators.joins import join_skewed
from reachmill.operators.rows import drop_null_rows, union_by_name
from reachmill.period import Month, MonthLike
from reachmill.plans import content, messages
from reachmill.plans.month import MonthPlan
from reachmill.settings import DEFAULTS, Settings
from reachmill.sources.parquet_files import replace_table
from reachmill.sources.tables import SourceLike, Sources
from reachmill.sources.workspace import materialize, resolve_output_folder

CLICK_FEATURES = (
    "channel_name",
    "service_name",
    "part_of_day",
    "content_age",
    "on_target",
    "usertype",
    "click_habit",
)
REJECTION_FEATURES = ("channel", "record")


def click_propensity(
    spark: SparkSession,
    source: SourceLike,
    month: MonthLike = None,
    out: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Predict the click probability of the month's messages, training on earlier messages."""
    plan = MonthPlan(spark, source, month, settings)
    folder = f"{resolve_output_folder(spark, out)}/click_propensity/{plan.month}"
    features_df = materialize(build_click_features(plan))
    start = F.lit(plan.month.start)
    train_df = features_df.where(F.col("period") < start)
    scoring_df = features_df.where(F.col("period") == start)
    scored = predict_probability(
        train_df, scoring_df, CLICK_FEATURES, "clicked", folder
    ).selectExpr("campaign_id", "temp_id", "uid", "clicked", "chance AS score")
    saved = replace_table(scored, f"{folder}/scores")
    report_metrics(spark, folder, compute_ranking_metrics(saved, "score", "clicked"))
    return saved


def build_click_features(plan: MonthPlan) -> DataFrame:
    """Return each message outcome with its send month as ``period`` and the ``CLICK_FEATURES``."""
    sources = plan.sources
    outcomes = materialize(
        plan.message_outcomes.select(
            "campaign_id",
            "temp_id",
            "uid",
            "clicked",
            month_start("sent_at").alias("period"),
        )
    )
    visit_month = month_start(to_local("visited_at", plan.settings.utc_offset_minutes))
    opens = drop_null_rows(
        sources["short_url_visits"], "short_url_id", "visited_at"
    ).select("uid", "short_url_id", visit_month.alias("period"))
    events = union_by_name(
        [
            outcomes.selectExpr("uid", "period", "1 AS sent"),
            opens.where("uid != 0")
            .distinct()
            .selectExpr("uid", "period", "1 AS opened"),
        ]
    )
    click_history = sum_prior_periods(events, ["uid"], ["sent", "opened"])

    items = sources["content_items"].join(
        content.collect_speciality_sets(sources["content_terms"], sources["lookups"]),
        content.ITEM_KEY,
        "left",
    )
    keyed_campaigns = content.with_item_key(
        plan.named_campaigns, plan.settings.all_types
    )
    campaign_items = join_skewed(keyed_campaigns, items, content.ITEM_KEY, "left")
    campaigns = campaign_items.select(
        *("campaign_id", "channel_name", "service_name", "specialities"),
        F.expr("hour(final_datetime) div 3 AS part_of_day"),
        months_apart("published_at", "final_datetime").alias("age"),
    )

    df = join_skewed(
        outcomes, click_history, ["uid", "period"], hot=plan.hot_users, by="temp_id"
    )
    df = join_skewed(df, plan.audience, "uid", "left", plan.hot_users, by="temp_id")
    df = join_skewed(df, campaigns, "campaign_id", hot=plan.hot_campaigns, by="temp_id")
    derived_features = {
        "content_age": F.expr("width_bucket(age, 0, 12, 4)"),
        "on_target": F.expr("CAST(array_contains(specialities, speciality) AS string)"),
        "click_habit": F.expr(
            "concat(least(sent, 2), '/', least(5 * opened div (sent + 2), 4))"
        ),
    }
    return df.withColumns(derived_features).select(*outcomes.columns, *CLICK_FEATURES)


def rejection_risk(
    spark: SparkSession,
    source: SourceLike,
    month: MonthLike = None,
    out: str | None = None,
) -> DataFrame:
    """Predict the rejection probability of delivery attempts from the start of the month onward.

    The model is trained on earlier attempts, using each user's delivery history on the channel.
    """
    month = Month.parse(month)
    folder = f"{resolve_output_folder(spark, out)}/rejection_risk/{month}"
    features_df = build_rejection_features(
        Sources.of(spark, source)["notification_logs"], month
    )
    train_df = features_df.where("NOT scored")
    scoring_df = features_df.where("scored")
    scored = predict_probability(
        train_df, scoring_df, REJECTION_FEATURES, "rejected", folder
    ).selectExpr("temp_id", "uid", "channel", "rejected", "chance AS risk")
    saved = replace_table(scored, f"{folder}/scores")
    report_metrics(spark, folder, compute_ranking_metrics(saved, "risk", "rejected"))
    return saved


def build_rejection_features(logs: DataFrame, month: Month) -> DataFrame:
    """Return each attempt with the delivery history of its user and channel as ``record``.

    ``record`` buckets the number of prior attempts and their failure rate. All attempts from the
    start of the month onward share one period, so none leaks into another's features.
    """
    is_scored = F.col("attempted_at") >= midnight(month.start)
    period = F.when(is_scored, F.lit(month.start)).otherwise(week_start("attempted_at"))
    attempts = materialize(
        messages.aggregate_attempts(logs).select(
            *(
                "temp_id",
                "uid",
                "channel",
                F.expr("CAST(failed AS bigint) AS rejected"),
            ),
            *(is_scored.alias("scored"), period.alias("period")),
        )
    )
    recipient_key = ["uid", "channel"]
    events = attempts.selectExpr(
        *recipient_key, "period", "1 AS tries", "rejected AS failures"
    )
    history = sum_prior_periods(events, recipient_key, ["tries", "failures"])
    history_bucket = F.expr(
        "concat(least(tries, 4), '/', 4 * failures div greatest(tries, 1))"
    )
    hot_keys = detect_hot_keys(attempts, recipient_key)
    df = join_skewed(
        attempts, history, [*recipient_key, "period"], hot=hot_keys, by="temp_id"
    )
    return materialize(
        df.withColumn("record", history_bucket).drop("tries", "failures", "period")
    )


def sum_prior_periods(
    events: DataFrame, keys: Sequence[str], count_cols: Sequence[str]
) -> DataFrame:
    """Sum ``count_cols`` over all earlier periods for each key and ``period`` that has events."""
    period_totals = events.groupBy(*keys, "period").agg(
        *(F.sum(name).alias(name) for name in count_cols)
    )
    prior_window = (
        f"OVER (PARTITION BY {', '.join(keys)} ORDER BY period"
        " ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    sum_exprs = [
        f"coalesce(sum({name}) {prior_window}, 0) AS {name}" for name in count_cols
    ]
    return period_totals.selectExpr(*keys, "period", *sum_exprs)
