"""Forecast daily read counts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachmill.models.training import report_metrics
from reachmill.operators.hot_keys import detect_hot_keys
from reachmill.operators.joins import join_skewed
from reachmill.operators.parallel import estimate_num_tasks
from reachmill.operators.rows import drop_null_rows
from reachmill.period import Month, MonthLike
from reachmill.plans import audience, content
from reachmill.settings import DEFAULTS, Settings
from reachmill.sources.parquet_files import replace_table
from reachmill.sources.tables import SourceLike, Sources
from reachmill.sources.workspace import materialize, resolve_output_folder

# Exponential decay factor: each week's weight relative to the following week.
WEEKLY_DECAY = 0.7


def daily_reads_forecast(
    spark: SparkSession,
    source: SourceLike,
    month: MonthLike = None,
    out: str | None = None,
    days: int = 14,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Forecast reads per speciality and content type for the days after the month.

    ``actual`` holds the reads recorded in the source tables for that day. Forecast error is
    reported alongside a seasonal naive baseline that repeats the month's last week.
    """
    sources = Sources.of(spark, source)
    month = Month.parse(month)
    output_folder = f"{resolve_output_folder(spark, out)}/daily_reads_forecast/{month}"
    daily_df = count_daily_reads(sources, settings)
    forecast_df = replace_table(
        forecast(daily_df, month.end, days), f"{output_folder}/forecast"
    )
    metrics_df = forecast_df.selectExpr(
        "sum(actual) AS reads",
        "sum(abs(forecast - actual)) AS absolute_error",
        "sum(abs(last_week - actual)) AS absolute_error_of_last_week",
    )
    report_metrics(spark, output_folder, metrics_df.first().asDict())
    return forecast_df.drop("last_week")


def count_daily_reads(sources: Sources, settings: Settings = DEFAULTS) -> DataFrame:
    """Count ``reads`` per speciality, content type and day.

    Speciality is joined before aggregating, so the groups per task are bounded by the lookup
    tables and the date range. Grouping by reader first would give nearly one group per read.
    """
    activities = sources["user_activities"]
    content_types = settings.all_types
    num_tasks = estimate_num_tasks(sources.spark, activities.count())
    reads = content.reads(
        activities, sources["content_items"], content_types, num_tasks
    )
    day = F.to_date("occurred_at").alias("day")
    dated_reads = drop_null_rows(reads, "occurred_at").select(
        "uid", "content_type", day
    )
    user_specialities = drop_null_rows(
        audience.load_profiles(sources, "speciality"), "speciality"
    )
    hot_keys = detect_hot_keys(
        content.extract_page_views(activities, content_types), "uid"
    )
    return (
        join_skewed(
            dated_reads,
            materialize(user_specialities),
            "uid",
            hot=hot_keys,
            tasks=num_tasks,
        )
        .groupBy("speciality", "content_type", "day")
        .agg(F.expr("count(*) AS reads"))
    )


def forecast(daily_df: DataFrame, start_date: date, days: int) -> DataFrame:
    """Forecast each series as its exponentially smoothed weekly total times a day-of-week share.

    Most series are too sparse to estimate their own weekly seasonality, so it is pooled by content
    type. The lookup tables bound the number of series, and the date range bounds their length.
    """
    weeks_ago = "(-1 - ahead) div 7"
    weight = (
        f"IF(ahead < 0, {1 - WEEKLY_DECAY}D * pow({WEEKLY_DECAY}D, {weeks_ago}), 0)"
    )
    weekday_sums = ", ".join(
        f"sum(IF(pmod(ahead, 7) = {day}, smoothed, 0))" for day in range(7)
    )
    series_df = (
        daily_df.withColumn("ahead", F.datediff("day", F.lit(start_date)))
        .withColumn("smoothed", F.expr(f"reads * {weight}"))
        .groupBy("speciality", "content_type")
        .agg(
            F.expr("min(ahead) < 0 AS has_history"),
            F.expr("sum(smoothed) AS weekly"),
            F.expr(f"array({weekday_sums}) AS by_weekday"),
            F.expr("map_from_entries(collect_list(struct(ahead, reads))) AS observed"),
        )
    )
    window = "OVER (PARTITION BY content_type, ahead)"
    weekday_share = (
        f"try_divide(sum(by_weekday[ahead % 7]) {window}, sum(weekly) {window})"
    )
    return (
        series_df.where("has_history")
        .withColumn("ahead", F.expr(f"explode(sequence(0, {days - 1}))"))
        .selectExpr(
            "speciality",
            "content_type",
            f"DATE '{start_date}' + ahead AS forecast_date",
            "coalesce(try_element_at(observed, ahead), 0) AS actual",
            f"coalesce(weekly * {weekday_share}, 0) AS forecast",
            "coalesce(try_element_at(observed, ahead % 7 - 7), 0) AS last_week",
        )
    )
