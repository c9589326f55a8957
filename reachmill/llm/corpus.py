"""Column expressions and row filters shared by the corpus operators."""

import os
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reachmill.operators.rows import top_per_group
from reachmill.sources.workspace import materialize

Folder = str | os.PathLike


def read_table(spark: SparkSession, folder: Folder, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(folder).rstrip('/')}/{name}.parquet")


def doc_id() -> Column:
    return F.col("doc_id").cast("long").alias("doc_id")


def row_number() -> Column:
    """Return a row id that is unique even for duplicates. Materialize it before joining on it."""
    return F.monotonically_increasing_id().alias("row")


def text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z only, using the much faster ``lower`` when the text is pure ASCII."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def in_fold(fold: int, folds: int) -> Column:
    """Check if the id string's CRC-32 modulo ``folds`` equals ``fold``. Null ids are in no fold."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False)
    )


def identity() -> Column:
    """Return a composite key of id and text hash to distinguish rows with null or duplicate ids."""
    return F.struct(doc_id(), F.xxhash64(text_or_empty()).alias("text_hash")).alias(
        "identity"
    )


def wrap_rows(docs: DataFrame, *columns: Column) -> DataFrame:
    """Wrap each row in a ``row`` struct to avoid name collisions with the added ``columns``."""
    return docs.select(F.struct("*").alias("row"), *columns)


def first_row_per_key(wrapped: DataFrame, key: str, *order_by: Column) -> DataFrame:
    """Return the first row per key from ``wrap_rows`` output, breaking ties deterministically."""
    return top_per_group(
        wrapped, key, [*order_by, F.xxhash64(F.col("row").cast("string"))], 1
    )


def filter_and_deduplicate(docs: DataFrame, keep_flags: DataFrame) -> DataFrame:
    """Return one row per ``identity`` whose ``stays`` flag is true.

    ``keep_flags`` must have a row for every row of ``docs``. Only rejected or duplicated keys are
    joined back. When there are few, Spark broadcasts them and no text is shuffled.
    """
    key_counts = keep_flags.groupBy("identity", "stays").count()
    rejected_or_duplicated = materialize(key_counts.where("NOT stays OR count > 1"))
    unique_docs = drop_rejected(docs, rejected_or_duplicated)
    duplicate_keys = rejected_or_duplicated.where("stays")
    if duplicate_keys.isEmpty():
        return unique_docs
    duplicates = wrap_rows(docs, identity()).join(
        duplicate_keys, "identity", "left_semi"
    )
    return unique_docs.union(first_row_per_key(duplicates, "identity").select("row.*"))


def drop_rejected(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Drop the rows of ``docs`` whose ``identity`` appears in ``rejected``."""
    wrapped = wrap_rows(docs, identity())
    return wrapped.join(rejected.select("identity"), "identity", "left_anti").select(
        "row.*"
    )
