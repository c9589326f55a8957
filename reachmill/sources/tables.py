"""Access to source tables backed by Parquet files, DataFrames or database queries."""

from __future__ import annotations

import os
from collections.abc import Iterable, Mapping, Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachmill.errors import SettingsError, SourceError
from reachmill.functions.text import try_parse_long
from reachmill.operators.joins import fits_broadcast
from reachmill.operators.narrowing import Keys, filter_by_keys, semi_join
from reachmill.operators.rows import drop_null_rows, union_by_name
from reachmill.sources.database import DatabaseQuery
from reachmill.sources.files import HadoopPath
from reachmill.sources.parquet_files import read_parquet
from reachmill.sources.schemas import (
    OPTIONAL_PART_COLUMNS,
    SOURCE_SCHEMAS,
    parse_column_types,
    create_empty_dataframe,
)
from reachmill.sources.summaries import Summary
from reachmill.sources.workspace import materialize

SourcePart = DataFrame | DatabaseQuery

_CAMPAIGN_ID_COLUMNS = ("id", "campaign_content_id")
_FILE_METADATA_COLUMNS = ("file_path", "file_size", "file_modification_time")


class Sources:
    """Provides each source table with its declared schema, e.g. ``sources["campaigns"]``.

    A table is read from the Parquet file or folder ``<folder>/<name>.parquet``, unless ``bound``
    maps it to a DataFrame or database query. Multiple parts are unioned, for example to combine
    primary and fallback stores on different servers, or the tables of several content types.
    Campaign ids may be strings; a campaign is dropped if its id or non-null content id is not an
    integer.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | os.PathLike | None = None,
        bound: Mapping[str, SourcePart | Sequence[SourcePart]] | None = None,
    ):
        self.spark = spark
        self.folder = None if folder is None else str(folder).rstrip("/")
        self._bound = dict(bound or {})
        self._opened: dict[str, DataFrame] = {}
        if unknown := sorted(self._bound.keys() - SOURCE_SCHEMAS.keys()):
            raise SettingsError(f"unknown source tables: {', '.join(unknown)}")

    @classmethod
    def of(cls, spark: SparkSession, source: SourceLike) -> Sources:
        return source if isinstance(source, Sources) else cls(spark, source)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = union_by_name(
                conform_to_schema(part, name) for part in self._parts(name)
            )
        return self._opened[name]

    def as_stored(self, name: str) -> DataFrame:
        """Return all of the table's rows with their original columns and types."""
        return union_by_name(self._parts(name))

    def replacing(self, **tables: SourcePart) -> Sources:
        return Sources(self.spark, self.folder, self._bound | tables)

    def in_database(self, name: str) -> bool:
        return any(isinstance(part, DatabaseQuery) for part in self._bound_parts(name))

    def is_small(self, name: str) -> bool:
        """Return whether the table is small enough that a full scan is cheaper than pruning."""
        return not self.in_database(name) and fits_broadcast(self[name])

    def matching(self, name: str, keys: Keys, exact: bool = True) -> DataFrame:
        """Return the rows that match ``keys``, which hold values for one of the table's columns.

        For database sources, the filter is pushed down and the query reruns each time the result
        is evaluated. See ``filter_by_keys`` for ``exact``.
        """
        if not self.in_database(name):
            return filter_by_keys(self[name], keys, exact)
        keys_df = materialize(keys.rows.distinct())
        fetched_df = union_by_name(
            conform_to_schema(part, name) for part in self._parts(name, keys_df)
        )
        return semi_join(fetched_df, keys_df, keys_df.count(), exact)

    def summarised(
        self, name: str, spec: Summary, keys: Keys | None = None
    ) -> DataFrame:
        """Aggregate the table, optionally filtered by ``keys`` on a grouping column.

        The aggregation is pushed down to database sources. If the table has multiple parts, each
        is partially aggregated and Spark merges the results.
        """
        if not self.in_database(name):
            return spec.of(self[name] if keys is None else self.matching(name, keys))
        parts = self._bound_parts(name)
        keys_df = None if keys is None else materialize(keys.rows.distinct())
        partial_agg, final_agg = spec.in_two_steps() if len(parts) > 1 else (spec, None)
        partial_schema = partial_agg.of(
            create_empty_dataframe(self.spark, SOURCE_SCHEMAS[name])
        ).schema

        def aggregate_part(part: SourcePart) -> DataFrame:
            if not isinstance(part, DatabaseQuery):
                return partial_agg.of(conform_to_schema(part, name))
            df = part.summarised(partial_agg).read(self.spark, keys_df)
            return df.select(
                [F.col(c.name).cast(c.dataType).alias(c.name) for c in partial_schema]
            )

        partial_df = union_by_name(map(aggregate_part, parts))
        matched_df = (
            partial_df
            if keys is None
            else semi_join(partial_df, keys_df, keys_df.count())
        )
        return matched_df if final_agg is None else final_agg.of(matched_df)

    def load_digests(self, name: str) -> dict[date, str]:
        """Return a change-detection digest for each load date of an event table.

        For file sources, only ``loaded_on`` is read: file paths, sizes and modification times
        serve as a proxy for the row contents.
        """
        df = self[name]
        if name not in self._bound and df.inputFiles():
            metadata_df = df.select(
                "loaded_on", *(f"_metadata.{c}" for c in _FILE_METADATA_COLUMNS)
            )
            df = metadata_df.groupBy(*metadata_df.columns).count()
        digest_expr = "string(sum(CAST(xxhash64(string(struct(*))) AS decimal(38))))"
        by_load_date = drop_null_rows(df, "loaded_on").groupBy("loaded_on")
        return dict(by_load_date.agg(F.expr(digest_expr)).collect())

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read the table as a stream of its existing files, followed by newly arriving ones."""
        if name in self._bound:
            raise SourceError(
                f"{name} is not kept in files, so it cannot be read as a stream"
            )
        location = self._locate(name)
        reader = self.spark.readStream.schema(self[name].schema)
        if files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # A file stream requires a folder or a glob, so a single file is passed as a glob.
        pattern = f"{self.folder}/{{{name}.parquet}}"
        return reader.parquet(pattern if location.is_file() else location.path)

    def as_of(self, cutoff_date: date) -> Sources:
        """Return these sources with only the receipts and visits loaded before ``cutoff_date``."""
        event_tables = ("notification_logs", "short_url_visits")
        return self.replacing(
            **{
                n: self[n].where(f"loaded_on < DATE '{cutoff_date}'")
                for n in event_tables
            }
        )

    def _locate(self, name: str) -> HadoopPath:
        if self.folder is None:
            raise SourceError(
                f"no folder or database query is set for the source table {name}"
            )
        location = HadoopPath(self.spark, f"{self.folder}/{name}.parquet")
        if not location.exists():
            raise SourceError(f"the source table {name} is missing from {self.folder}")
        return location

    def _bound_parts(self, name: str) -> Sequence[SourcePart]:
        bound = self._bound.get(name, [])
        return bound if isinstance(bound, Sequence) else [bound]

    def _parts(self, name: str, keys_df: DataFrame | None = None) -> list[DataFrame]:
        if name in self._bound:
            parts = self._bound_parts(name)
            return [
                p.read(self.spark, keys_df) if isinstance(p, DatabaseQuery) else p
                for p in parts
            ]
        try:
            return [read_parquet(self.spark, self._locate(name))]
        except AnalysisException as error:
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
            return [create_empty_dataframe(self.spark, SOURCE_SCHEMAS[name])]


SourceLike = Sources | str | os.PathLike


def require_columns(
    table: str, available: Iterable[str], required: Iterable[str]
) -> None:
    present = {column.lower() for column in available}
    if missing := [column for column in required if column.lower() not in present]:
        raise SourceError(f"{table} lacks the columns {', '.join(missing)}")


def with_parsed_ids(campaigns: DataFrame) -> DataFrame:
    """Parse the campaign and content ids as longs, using null for invalid values.

    Adds ``bad_content_id`` to distinguish a malformed content id from a missing one.
    """
    parsed_ids = {
        name: try_parse_long(F.col(name).cast("string"))
        for name in _CAMPAIGN_ID_COLUMNS
    }
    is_malformed = F.isnotnull("campaign_content_id") & F.isnull(
        parsed_ids["campaign_content_id"]
    )
    return campaigns.withColumns({**parsed_ids, "bad_content_id": is_malformed})


def conform_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Cast one part of a source table to the declared schema."""
    column_types = parse_column_types(SOURCE_SCHEMAS[table])
    missing_optional = OPTIONAL_PART_COLUMNS.get(table, set()) - {
        column.lower() for column in df.columns
    }
    require_columns(table, [*df.columns, *missing_optional], column_types)
    if df.dtypes == list(column_types.items()):
        return df
    if table == "campaigns":
        df = with_parsed_ids(df).where("id IS NOT NULL AND NOT bad_content_id")
    exprs = {
        column: "NULL" if column in missing_optional else column
        for column in column_types
    }
    return df.selectExpr(
        *(f"CAST({exprs[c]} AS {dtype}) AS {c}" for c, dtype in column_types.items())
    )
