"""Small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachmill.operators.rows import create_small_dataframe

# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = (
    "row identity score count fingerprint text_sha256 keep_id shard slot before total slice lot "
    "start length ids words spans kind n_tokens label tokens rank range weight buckets n_words "
    "quality traits line runs collapsed"
).split()


def generate_text(
    seed: int, num_words: int, syllables: str = "ta ne ri so lu ma ke do pi vu"
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables.split(), k=3)) for _ in range(num_words)
    )


EDGE_CASE_TEXTS = [
    (1, generate_text(1, 80)),
    (1, generate_text(1, 80)),
    (2, generate_text(1, 80).upper()),
    (3, None),
    (4, ""),
    (5, " \t\n\x0b\x0c\r"),
    (6, "Ünï CÖDE İ ΟΔΟΣ é 漢字 🙂 x\x1cy\x85z\x00"),
    (7, "ünï cöde İ ΟΔΟΣ é 漢字 🙂 x\x1cy\x85z\x00"),
    (8, generate_text(2, 40_000)),
    (9, "z" * 20_000),
    (10, "12 + 34 = 46!"),
    (11, "it's  <|endoftext|>  they'LL\n\n <|startoftext|>'d <|ENDOFTEXT|>"),
    (-(2**62), "one"),
    (None, generate_text(3, 30)),
    (None, "one"),
]


def documents(spark: SparkSession, records: Iterable[tuple]) -> DataFrame:
    """Build a three-partition DataFrame of documents with a null ``lang`` and conflicting columns."""
    docs = create_small_dataframe(
        spark, records, "doc_id long, text string"
    ).repartition(3)
    extra_cols = {name: F.lit(name) for name in CONFLICTING_COLUMNS}
    return docs.withColumns({"lang": F.lit(None).cast("string"), **extra_cols})


def column(folder: Path, table: str, value_col: str, key_col: str = "doc_id") -> dict:
    columns = pq.read_table(
        folder / f"{table}.parquet", columns=[key_col, value_col]
    ).to_pydict()
    return dict(zip(columns[key_col], columns[value_col]))
