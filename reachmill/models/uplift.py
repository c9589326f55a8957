"""Campaign uplift modelling with separate treatment and control models (a T-learner)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachmill.analytics.attribution import ATTRIBUTION_WINDOW, build_experiment_groups
from reachmill.functions.times import (
    interval,
    midnight,
    month_start,
    months_apart,
    to_local,
)
from reachmill.models.response import sum_prior_periods
from reachmill.models.training import predict_probability, report_metrics
from reachmill.operators.joins import join_skewed
from reachmill.operators.profiles import ProfileSpec
from reachmill.operators.rows import drop_null_rows, union_by_name
from reachmill.period import MonthLike
from reachmill.plans import content
from reachmill.plans.month import MonthPlan
from reachmill.settings import DEFAULTS, Settings
from reachmill.sources.parquet_files import replace_table
from reachmill.sources.tables import SourceLike
from reachmill.sources.workspace import materialize, resolve_output_folder, profiled

UPLIFT_FEATURES = (
    "channel_name",
    "content_age",
    "on_target",
    "usertype",
    "click_habit",
    "response_habit",
    "reading",
)


def campaign_uplift(
    spark: SparkSession,
    source: SourceLike,
    month: MonthLike = None,
    out: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Estimate a message's uplift in read probability for each user and campaign in the month.

    Users are randomly held out of each campaign, so the difference between the ``treated`` and
    control models is the causal effect of the message. Both are trained on campaigns whose one-week
    attribution window closed before the month; if either group is empty, the uplift is 0. The
    month's own outcomes are used only for evaluation.
    """
    plan = MonthPlan(spark, source, month, settings)
    folder = f"{resolve_output_folder(spark, out)}/campaign_uplift/{plan.month}"
    features_df = materialize(build_uplift_features(plan))
    train_df = features_df.where(
        F.col("sent_at") + interval(ATTRIBUTION_WINDOW) < midnight(plan.month.start)
    )
    scoring_df = features_df.where(month_start("sent_at") == F.lit(plan.month.start))
    estimates = estimate_uplift(train_df, scoring_df, folder)
    columns = "campaign_id", "uid", "treated", "has_read", "uplift"
    saved = replace_table(estimates.select(*columns), f"{folder}/estimates")
    report_metrics(spark, folder, _compute_holdout_metrics(saved))
    return saved


def estimate_uplift(
    train_df: DataFrame, scoring_df: DataFrame, folder: str
) -> DataFrame:
    """Add ``uplift`` and save the models to ``<folder>/treated`` and ``<folder>/control``."""
    if train_df.select("treated").distinct().count() < 2:
        train_df = train_df.limit(0)
    for group_name, treated in (("treated", 1), ("control", 0)):
        group_df = train_df.where(F.col("treated") == treated)
        scored = predict_probability(
            group_df, scoring_df, UPLIFT_FEATURES, "has_read", f"{folder}/{group_name}"
        )
        scoring_df = scored.withColumnRenamed("chance", f"chance_if_{group_name}")
    return scoring_df.withColumn(
        "uplift", F.expr("chance_if_treated - chance_if_control")
    )


def build_uplift_features(plan: MonthPlan) -> DataFrame:
    """Build ``UPLIFT_FEATURES`` for the treatment and control groups of every campaign.

    Features use only what was known before the campaign's month began.
    """
    sources = plan.sources
    groups = build_experiment_groups(plan, plan.named_campaigns)
    with_period = groups.withColumn("period", month_start("sent_at"))
    assignments = profiled(with_period, ProfileSpec(keys=["campaign_id", "uid"]))
    item_specialities = content.collect_speciality_sets(
        sources["content_terms"], sources["lookups"]
    )
    items = sources["content_items"].join(item_specialities, content.ITEM_KEY, "left")
    keyed_campaigns = content.with_item_key(
        plan.named_campaigns, plan.settings.all_types
    )
    campaigns = join_skewed(keyed_campaigns, items, content.ITEM_KEY).select(
        "campaign_id",
        "channel_name",
        "specialities",
        months_apart("published_at", "final_datetime").alias("age"),
    )

    user_skew_options = {"hot": assignments.hot("uid"), "by": "campaign_id"}
    df = join_skewed(
        assignments.rows,
        _build_engagement_history(plan, assignments.rows),
        ["uid", "period"],
        **user_skew_options,
    )
    df = join_skewed(df, plan.audience, "uid", "left", **user_skew_options)
    df = join_skewed(
        df, campaigns, "campaign_id", hot=assignments.hot("campaign_id"), by="uid"
    )
    return df.selectExpr(
        *(
            "campaign_id",
            "uid",
            "sent_at",
            "treated",
            "has_read",
            "channel_name",
            "usertype",
        ),
        "width_bucket(age, 0, 12, 4) AS content_age",
        "CAST(array_contains(specialities, speciality) AS string) AS on_target",
        "concat(least(sent, 2), '/', least(5 * opened div (sent + 2), 4)) AS click_habit",
        "least(8 * responded div (sent + 2), 4) AS response_habit",
        "least(floor(log(4, 1 + views)), 4) AS reading",
    )


def _build_engagement_history(plan: MonthPlan, assignments: DataFrame) -> DataFrame:
    """For each user and month, count their sends, opens, responses and views in prior months."""
    visits = drop_null_rows(
        plan.sources["short_url_visits"], "short_url_id", "visited_at"
    )
    visit_month = month_start(to_local("visited_at", plan.settings.utc_offset_minutes))
    opens = visits.where("uid != 0").select(
        "uid", "short_url_id", visit_month.alias("period")
    )
    views = content.extract_page_views(
        plan.sources["user_activities"], plan.settings.all_types
    )
    views_with_period = drop_null_rows(views, "occurred_at").withColumn(
        "period", month_start("occurred_at")
    )
    # A response is known only after its attribution window closes.
    responses = assignments.withColumn(
        "period", month_start(F.col("sent_at") + interval(ATTRIBUTION_WINDOW))
    )
    events = [
        assignments.selectExpr("uid", "period", "treated AS sent"),
        responses.selectExpr("uid", "period", "treated * has_read AS responded"),
        opens.distinct().selectExpr("uid", "period", "1 AS opened"),
        views_with_period.selectExpr("uid", "period", "1 AS views"),
    ]
    return sum_prior_periods(
        union_by_name(events), ["uid"], ["sent", "responded", "opened", "views"]
    )


def _compute_holdout_metrics(estimates: DataFrame) -> dict[str, float | None]:
    """Compare predicted uplift with observed lift for campaigns that have a control group.

    Observed lift is reported overall and on each side of the median predicted uplift.
    """
    campaigns_with_controls = (
        estimates.where("treated = 0").select("campaign_id").distinct()
    )
    eval_df = join_skewed(
        estimates, campaigns_with_controls, "campaign_id", "left_semi"
    )
    (median,) = eval_df.selectExpr(
        "coalesce(percentile_approx(uplift, 0.5), 0)"
    ).first()

    def build_lift_expr(condition: str) -> str:
        treated_rate, control_rate = (
            f"avg(has_read) FILTER (WHERE treated = {flag} AND {condition})"
            for flag in "10"
        )
        return f"{treated_rate} - {control_rate}"

    metrics = eval_df.selectExpr(
        "count(*) AS pairs",
        "avg(uplift) AS mean_uplift",
        f"{build_lift_expr('true')} AS lift",
        f"{build_lift_expr(f'uplift > double({median})')} AS lift_of_upper_half",
        f"{build_lift_expr(f'uplift <= double({median})')} AS lift_of_lower_half",
    )
    return metrics.first().asDict()
