"""Storage for one month's stage tables and reports."""

import logging
from collections.abc import Mapping
from dataclasses import asdict

from pyspark.sql import Column, DataFrame, SparkSession

from reachmill.errors import OutputError
from reachmill.functions.times import month_text
from reachmill.operators.profiles import (
    Profile,
    ProfiledTable,
    ProfileSpec,
    observe_profile,
)
from reachmill.period import Month
from reachmill.sources.files import HadoopPath
from reachmill.sources.parquet_files import BucketSpec, read_bucketed, write_with_counts
from reachmill.sources.schemas import STAGE_SCHEMAS, get_stage_columns
from reachmill.sources.workspace import resolve_output_folder

log = logging.getLogger(__name__)

# Statistics collected on write, so downstream stages can use them without scanning the table.
_PROFILE_SPECS = {
    "campaign_base": ProfileSpec(keys=["campaign_utmsource"]),
    "campaign_links": ProfileSpec(domains=["shorturl_id"]),
    "resolve_messages": ProfileSpec(domains=["id"]),
    "delivery_log": ProfileSpec(domains=["uid", "channel", "status"]),
    "message_keys": ProfileSpec(keys=["campaign_id", "temp_id"]),
    "best_delivery": ProfileSpec(keys=["uid"]),
}
# Bucketed stages, mapped to the join key that downstream stages use.
_BUCKETED_BY = {"best_delivery": "temp_id"}


class StageStore:
    """Manages ``<out>/<YYYY-MM>/stages/<stage>`` and ``<out>/<YYYY-MM>/reports/<name>``.

    A stage is complete once its folder contains a manifest with the stage, month and row count.
    Overwriting a stage deletes the manifest first and writes it last, so output from an interrupted
    run is never treated as complete. The click fact is partitioned by ``send_month``. The manifest
    also stores the profile and bucket spec, so a resumed run gets the same plans as a full run.
    """

    def __init__(self, spark: SparkSession, out: str | None, month: Month):
        self.spark = spark
        self.month = month
        self.folder = f"{resolve_output_folder(spark, out)}/{month}"

    def stage_path(self, stage: str) -> str:
        return f"{self.folder}/stages/{stage}"

    def report_path(self, name: str) -> str:
        return f"{self.folder}/reports/{name}"

    def write(
        self,
        stage: str,
        rows: DataFrame,
        count_conditions: Mapping[str, Column] | None = None,
    ) -> DataFrame:
        """Overwrite the stage, log its total and conditional counts, and return the written rows."""
        partitions = (
            {"send_month": month_text("final_datetime")}
            if stage == "click_fact"
            else None
        )
        buckets = None
        if stage in _BUCKETED_BY:
            num_buckets = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
            buckets = BucketSpec(_BUCKETED_BY[stage], num_buckets)
        rows, get_profile = observe_profile(
            rows, _PROFILE_SPECS.get(stage, ProfileSpec())
        )
        path = self.stage_path(stage)
        columns = get_stage_columns(stage)
        counts = write_with_counts(
            rows, path, columns, count_conditions, partitions, buckets
        )
        metadata = {**counts, "buckets": buckets, "profile": asdict(get_profile())}
        self._seal(stage).publish_json(
            {"stage": stage, "month": str(self.month), **metadata}
        )
        summary = ", ".join(f"{count} {name}" for name, count in counts.items())
        log.info("%s %s: %s", self.month, stage, summary)
        return self._rows(stage)

    def read(self, stage: str) -> DataFrame:
        self.require(stage)
        return self._rows(stage)

    def profiled(self, stage: str) -> ProfiledTable:
        """Read the stage with its profile for downstream use, preserving any bucketing."""
        manifest = self._sealed(stage)
        path = self.stage_path(stage)
        if buckets := manifest.get("buckets"):
            df = read_bucketed(
                self.spark, path, STAGE_SCHEMAS[stage], BucketSpec(*buckets)
            )
        else:
            df = self._rows(stage)
        return ProfiledTable(df, Profile(**manifest.get("profile", {})))

    def fact_of_month(self) -> DataFrame:
        """Read only this month's ``send_month`` partition of the click fact."""
        self.require("click_fact")
        schema = f"{STAGE_SCHEMAS['click_fact']}, send_month string"
        fact_df = self.spark.read.schema(schema).parquet(self.stage_path("click_fact"))
        return fact_df.where(f"send_month = '{self.month}'")

    def require(self, stage: str) -> int:
        """Return the stage's row count, or raise if the stage is not complete for this month."""
        return self._sealed(stage)["rows"]

    def _sealed(self, stage: str) -> dict:
        path = self.stage_path(stage)
        manifest_file = self._seal(stage)
        if not manifest_file.exists():
            state = "unfinished" if HadoopPath(self.spark, path).exists() else "missing"
            raise OutputError(f"the stage {stage} of {self.month} is {state} at {path}")
        manifest = manifest_file.read_json()
        if (manifest["stage"], manifest["month"]) != (stage, str(self.month)):
            raise OutputError(
                f"{path} holds {manifest['stage']} of {manifest['month']}, not {stage} of {self.month}"
            )
        return manifest

    def _rows(self, stage: str) -> DataFrame:
        df = self.spark.read.schema(STAGE_SCHEMAS[stage]).parquet(
            self.stage_path(stage)
        )
        return df.select(*get_stage_columns(stage))

    def _seal(self, stage: str) -> HadoopPath:
        return HadoopPath(self.spark, f"{self.stage_path(stage)}/_stage.json")
