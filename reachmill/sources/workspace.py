"""Intermediate results in the shared folder that the cluster names in ``spark.checkpoint.dir``.

Nothing is kept on an executor's own disk, so losing an executor costs only its running tasks.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from reachmill.errors import SettingsError
from reachmill.operators.profiles import (
    Profile,
    ProfiledTable,
    ProfileSpec,
    observe_profile,
)
from reachmill.sources.files import HadoopPath

_scoped_scratch_folders: ContextVar[list[HadoopPath]] = ContextVar("scratch folders")


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created inside the block on exit, even if it raises."""
    created_folders: list[HadoopPath] = []
    token = _scoped_scratch_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_scratch_folders.reset(token)
        for folder in created_folders:
            folder.remove_temporary_folder()


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a folder shared by all executors, deleted when its scope or the application ends."""
    folder = HadoopPath(
        spark, f"{_get_scratch_root(spark)}/reachmill-{purpose}-{uuid.uuid4().hex}"
    )
    folder.create_temporary_folder()
    _scoped_scratch_folders.get([]).append(folder)
    return folder.path


def resolve_output_folder(spark: SparkSession, out: str | None) -> str:
    """Return the given output folder, or a scratch folder for callers that only need the rows."""
    return (
        create_scratch_folder(spark, "output") if out is None else str(out).rstrip("/")
    )


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to a scratch Parquet table and read it back, so it is computed only once.

    This also truncates the lineage between iterations. Unlike a checkpoint, the table supports
    column pruning and gives Spark an accurate size for broadcast decisions.
    """
    return _read_materialized(create_scratch_folder(df.sparkSession, "table"), df)


def profiled(df: DataFrame, spec: ProfileSpec, unless: bool = False) -> ProfiledTable:
    """Materialize a DataFrame and profile its hot keys and domains in the same pass.

    If ``unless`` is true, return the DataFrame unchanged with an empty profile. Use this for a
    result that is read once and may be too small to benefit from profiling.
    """
    if unless:
        return ProfiledTable(df, Profile())
    observed_df, get_profile = observe_profile(df, spec)
    return ProfiledTable(materialize(observed_df), get_profile())


class IterationMaterializer:
    """Materializes the result of each iteration, retaining only the latest two."""

    def __init__(self):
        self._folders: list[str] = []

    def save(self, df: DataFrame) -> DataFrame:
        self._folders.append(create_scratch_folder(df.sparkSession, "step"))
        materialized_df = _read_materialized(self._folders[-1], df)
        if len(self._folders) > 2:
            HadoopPath(df.sparkSession, self._folders.pop(0)).remove_temporary_folder()
        return materialized_df


def _read_materialized(folder: str, df: DataFrame) -> DataFrame:
    df.write.parquet(f"{folder}/rows")
    return df.sparkSession.read.schema(df.schema).parquet(f"{folder}/rows")


def _get_scratch_root(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to the temp directory only in local mode."""
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if root is None and context.master.split("[")[0] != "local":
        raise SettingsError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return (root or tempfile.gettempdir()).rstrip("/")
