"""Streaming jobs over link visits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachmill.functions.times import hour_start, time_of_day, to_local
from reachmill.operators.changes import diff_snapshots, latest
from reachmill.operators.joins import join_skewed
from reachmill.operators.profiles import ProfileSpec
from reachmill.operators.rows import drop_null_rows
from reachmill.period import MonthLike
from reachmill.plans.month import MonthPlan
from reachmill.settings import DEFAULTS, Settings
from reachmill.sources.batches import BatchTable
from reachmill.sources.tables import SourceLike, Sources
from reachmill.sources.workspace import materialize, resolve_output_folder, profiled
from reachmill.streaming.runner import CATCH_UP_PACE, Pace, run

_VISIT_KEY = ("short_url_id", "uid", "visited_at")

LANDED_SCHEMA = """
    short_url_id bigint, uid bigint, visited_at timestamp_ntz, click_date date, click_time string"""
_HOUR_FIELDS = "hour_start timestamp_ntz, day date"
_SEEN_SCHEMA = (
    f"short_url_id bigint, uid bigint, visited_at timestamp_ntz, {_HOUR_FIELDS}"
)
_HOURLY_SCHEMA = (
    f"campaign_utmsource string, {_HOUR_FIELDS}, visits bigint, visitors bigint"
)


def stream_visit_landing(
    spark: SparkSession,
    source: SourceLike,
    out: str | None = None,
    settings: Settings = DEFAULTS,
    pace: Pace = CATCH_UP_PACE,
) -> DataFrame:
    """Write deduplicated visits to ``<out>/visit_landing/visits``, partitioned by local click date.

    Duplicates are detected however late they arrive, by scanning only their date partition. Rows
    with a null key column go to the sibling ``quarantine`` folder with a rejection reason.
    """
    folder = f"{resolve_output_folder(spark, out)}/visit_landing"
    visits_table = BatchTable(spark, f"{folder}/visits", LANDED_SCHEMA, "click_date")
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    null_checks = ", ".join(
        f"IF({name} IS NULL, 'no {name}', NULL)" for name in _VISIT_KEY
    )
    clicked_at = to_local("visited_at", settings.utc_offset_minutes)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        checked_df = batch_df.withColumn(
            "reason", F.expr(f"concat_ws(', ', {null_checks})")
        )
        invalid_df = checked_df.where("reason != ''")
        invalid_df.write.mode("overwrite").parquet(
            f"{folder}/quarantine/batch={batch_id}"
        )
        visits = drop_null_rows(batch_df, *_VISIT_KEY).withColumns(
            {"click_date": F.to_date(clicked_at), "click_time": time_of_day(clicked_at)}
        )
        existing_visits = visits_table.near(visits, before=batch_id)
        new_visits = (
            visits.drop("loaded_on")
            .distinct()
            .join(existing_visits, list(_VISIT_KEY), "left_anti")
        )
        # Range-partition by time to limit the file count and split high-volume days across tasks.
        partitioned_df = new_visits.repartitionByRange(
            num_partitions, "visited_at", "uid"
        )
        visits_table.write(batch_id, partitioned_df, rebalance=False)

    stream = Sources.of(spark, source).stream("short_url_visits", pace.files_per_batch)
    run(stream, folder, process_batch, pace)
    return visits_table.read().drop("batch")


def stream_campaign_clicks_hourly(
    spark: SparkSession,
    source: SourceLike,
    month: MonthLike = None,
    out: str | None = None,
    settings: Settings = DEFAULTS,
    pace: Pace = CATCH_UP_PACE,
) -> DataFrame:
    """Maintain exact counts of visits and distinct known visitors per campaign and local hour.

    The month's campaign links are snapshotted at job start. Late visits always count: each batch
    recomputes the affected UTM sources and hours from the stored visits.
    """
    plan = MonthPlan(spark, source, month, settings)
    folder = f"{resolve_output_folder(spark, out)}/{plan.month}/campaign_clicks"
    visits_table = BatchTable(spark, f"{folder}/visits", _SEEN_SCHEMA, "day")
    hourly_table = BatchTable(spark, f"{folder}/hourly", _HOURLY_SCHEMA, "day")
    links = materialize(
        plan.distinct_links.withColumnRenamed("shorturl_id", "short_url_id")
    )
    clicked_at = to_local("visited_at", settings.utc_offset_minutes)
    time_cols = {"hour_start": hour_start(clicked_at), "day": F.to_date(clicked_at)}
    group_cols = ["campaign_utmsource", *time_cols]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        visits = drop_null_rows(batch_df, "short_url_id", "visited_at").withColumns(
            time_cols
        )
        visits_table.write(batch_id, visits)
        link_hours = visits.select("short_url_id", *time_cols).distinct()
        visited_links = join_skewed(link_hours, links, "short_url_id")
        affected_keys = materialize(visited_links.select(*group_cols).distinct())
        affected_links = materialize(
            join_skewed(links, affected_keys, "campaign_utmsource")
        )
        stored_visits = visits_table.matching(
            affected_links.select("short_url_id", *time_cols), before=batch_id + 1
        )
        profiled_visits = profiled(
            stored_visits.drop("batch").distinct(), ProfileSpec(keys=["short_url_id"])
        )
        hot_keys = profiled_visits.hot("short_url_id")
        counts = (
            join_skewed(
                profiled_visits.rows,
                links,
                "short_url_id",
                hot=hot_keys,
                by="visited_at",
            )
            .groupBy(*group_cols)
            .agg(
                F.expr("count(*) AS visits"),
                F.expr("count(DISTINCT nullif(uid, 0)) AS visitors"),
            )
        )
        previous_counts = latest(
            hourly_table.matching(affected_keys, before=batch_id), group_cols
        )
        hourly_table.write(
            batch_id, diff_snapshots(previous_counts, counts, group_cols)
        )

    run(
        plan.sources.stream("short_url_visits", pace.files_per_batch),
        folder,
        process_batch,
        pace,
    )
    per_campaign = join_skewed(
        latest(hourly_table.read(), group_cols), plan.window, "campaign_utmsource"
    )
    return per_campaign.select("campaign_id", "hour_start", "visits", "visitors")
