"""Stage outputs: a Parquet table for every stage and a CSV for the four report stages."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reachmill.operators.tiers import FALLBACK, PRIMARY
from reachmill.period import Month
from reachmill.settings import Settings
from reachmill.sources.csv_files import write_csv
from reachmill.sources.stage_store import StageStore


@dataclass(frozen=True)
class Report:
    """CSV output options for a stage. ``{month}`` in the title is the month's English name."""

    title: str
    compressed: bool = False
    descending_by: str | None = None

    def name(self, month: Month) -> str:
        return self.title.format(month=month.name)


# The downstream team expects the reports under these names.
REPORTS = {
    "age_report": Report("Speciality_month_diff_campaign_{month}"),
    "template_report": Report("Content_template_analysis_{month}"),
    "content_catalog": Report("All_content_data_Current", compressed=True),
    "click_rate_summary": Report("data_month_{month}", descending_by="click_rate"),
}


def report_path(store: StageStore, stage: str) -> str:
    return store.report_path(REPORTS[stage].name(store.month))


def save_stage(
    store: StageStore, stage: str, df: DataFrame, settings: Settings
) -> DataFrame:
    """Overwrite the stage's table for the month, and its CSV report if it has one."""
    saved_df = store.write(stage, df, _get_stage_metrics(stage, settings))
    if report := REPORTS.get(stage):
        report_df = (
            saved_df.orderBy(F.desc(report.descending_by))
            if report.descending_by
            else saved_df
        )
        write_csv(report_df, report_path(store, stage), report.compressed)
    return saved_df


def _get_stage_metrics(stage: str, settings: Settings) -> dict[str, Column]:
    if stage in ("resolve_messages", "delivery_log"):
        return {
            f"from the {name} store": F.col("store") == name
            for name in (PRIMARY, FALLBACK)
        }
    if stage == "content_catalog":
        return {
            entry.label: F.col("type") == entry.label
            for entry in settings.content_types
        }
    return {}
