"""Export and validate the three monthly deliverables, and reload an exported catalog."""

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachmill.errors import OutputError
from reachmill.functions.text import NOT_FOUND, try_parse_long
from reachmill.functions.times import try_parse_timestamp
from reachmill.jobs.outputs import REPORTS, report_path, save_stage
from reachmill.operators.rows import union_by_name
from reachmill.period import MonthLike
from reachmill.plans.month import MonthPlan
from reachmill.settings import DEFAULTS, Settings
from reachmill.sources.csv_files import read_csv, read_csv_columns
from reachmill.sources.files import HadoopPath
from reachmill.sources.schemas import STAGE_SCHEMAS
from reachmill.sources.stage_store import StageStore
from reachmill.sources.tables import SourceLike
from reachmill.sources.workspace import materialize

log = logging.getLogger(__name__)

# Maps each delivered stage to the free-text column most likely to be corrupted in a CSV export.
DELIVERABLES = {
    "age_report": "speciality",
    "template_report": "template_content",
    "content_catalog": "title",
}


def report_bundle(
    spark: SparkSession,
    source: SourceLike,
    month: MonthLike = None,
    out: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write only the month's three deliverables and validate them by reading them back.

    This is faster than a full run when the other stage tables are not needed.
    """
    plan = MonthPlan(spark, source, month, settings)
    plan.reported_exposure = materialize(plan.reported_exposure)
    store = StageStore(spark, out, plan.month)
    for stage in DELIVERABLES:
        save_stage(store, stage, getattr(plan, stage), settings)
    return hand_over(store)


def require_reports(store: StageStore, stages: Iterable[str]) -> None:
    """Raise ``OutputError`` listing any reports for ``stages`` that lack a ``_SUCCESS`` marker."""
    missing = [
        REPORTS[stage].name(store.month)
        for stage in stages
        if not HadoopPath(store.spark, f"{report_path(store, stage)}/_SUCCESS").exists()
    ]
    if missing:
        raise OutputError(
            f"deliverables of {store.month} are missing: {', '.join(missing)}"
        )


def hand_over(store: StageStore) -> DataFrame:
    """Validate the written deliverables and write a ``bundle.json`` manifest alongside them.

    Raise ``OutputError`` if a report is missing or its row count differs from its stage table's.
    """
    require_reports(store, DELIVERABLES)
    manifest = materialize(
        union_by_name(_read_report(store, stage) for stage in DELIVERABLES)
    )
    entries = {row.deliverable: row.asDict() for row in manifest.collect()}
    for stage in DELIVERABLES:
        name = REPORTS[stage].name(store.month)
        expected = store.require(stage)
        if (actual := entries[name]["row_count"]) != expected:
            raise OutputError(
                f"{name} holds {actual} records, but {stage} has {expected} rows"
            )
    HadoopPath(store.spark, store.report_path("bundle.json")).write_json(
        list(entries.values())
    )
    log.info("%s: the deliverables are ready in %s", store.month, store.report_path(""))
    return manifest


def reload_catalog(spark: SparkSession, path: str) -> DataFrame:
    """Read an exported catalog CSV into a typed DataFrame.

    Placeholders and unparseable values become null.
    """
    numeric_columns = ["status", "reach", "popularity"]
    text_columns = ["title", "specialities"]
    required_columns = [
        "type",
        "type_id",
        *text_columns,
        "publication_date",
        *numeric_columns,
    ]
    return read_csv_columns(spark, path, required_columns).select(
        "type",
        try_parse_long("type_id").alias("type_id"),
        *(F.nullif(name, F.lit(NOT_FOUND)).alias(name) for name in text_columns),
        try_parse_timestamp("publication_date").alias("published_at"),
        *(try_parse_long(name).alias(name) for name in numeric_columns),
    )


def _read_report(store: StageStore, stage: str) -> DataFrame:
    report = REPORTS[stage]
    return read_csv(
        store.spark, report_path(store, stage), STAGE_SCHEMAS[stage]
    ).selectExpr(
        f"'{report.name(store.month)}' AS deliverable",
        f"'{store.month.label}' AS month_label",
        f"{report.compressed} AS compressed",
        "count(*) AS row_count",
        f"coalesce(sum(length({DELIVERABLES[stage]})), 0) AS text_length",
    )
