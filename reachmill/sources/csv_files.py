"""Spreadsheet-compatible CSV I/O that round-trips strings unchanged."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from reachmill.errors import OutputError
from reachmill.sources.files import HadoopPath
from reachmill.sources.tables import require_columns

# Use RFC 4180 quoting. By default, Spark escapes quotes with a backslash and trims fields.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(
    df: DataFrame, path: str, compressed: bool = False, mode: str = "overwrite"
) -> None:
    """Write a directory of CSV part files, each with a header, preserving row order."""
    writer = df.write.mode(mode).options(**_CSV_OPTIONS, emptyValue="", lineSep="\n")
    # Report delivery detects completion by the _SUCCESS marker, which some clusters disable.
    writer = writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
    writer.csv(path, compression="gzip" if compressed else "none")


def read_csv(
    spark: SparkSession, path: str, schema: StructType | str | None
) -> DataFrame:
    """Read CSV part files, validating headers against the schema. Empty fields become null."""
    if not HadoopPath(spark, path).exists():
        raise OutputError(f"there is no CSV at {path}")
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )
    return reader.csv(str(path), schema=schema)


def read_csv_columns(
    spark: SparkSession, path: str, columns: Sequence[str]
) -> DataFrame:
    """Read the given columns as strings, regardless of their position in the header."""
    header = read_csv(spark, path, None).columns
    require_columns(str(path), header, columns)
    schema = StructType([StructField(name, StringType()) for name in header])
    return read_csv(spark, path, schema).select(*columns)
