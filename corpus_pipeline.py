"""Pipeline that turns raw documents into packed training sequences.

Each stage reads the previous stage's output back from Parquet, and all but the last preserve
the document schema. Null and empty texts have no language and are dropped in the first stage.
Duplicate rows are removed in the second stage; a row with a null id is processed normally but
has the lowest priority among its duplicates. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from reachmill.llm.contamination import drop_contaminated
from reachmill.llm.corpus import Folder, read_table
from reachmill.llm.exact_copies import drop_exact_duplicates
from reachmill.llm.language import drop_unidentified, fit_language_prototypes
from reachmill.llm.queries import pack_for_training
from reachmill.llm.simhash import drop_near_duplicates
from reachmill.sources.workspace import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: Folder
) -> DataFrame:
    """Fit language prototypes on the labeled documents and drop texts that match none of them."""
    return drop_unidentified(docs, fit_language_prototypes(docs))


def remove_exact_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: Folder
) -> DataFrame:
    """Deduplicate texts ignoring ASCII case, keeping the largest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: Folder
) -> DataFrame:
    """Cluster texts linked by a SimHash Hamming distance of at most 4, keeping the smallest id."""
    return drop_near_duplicates(docs, shingle_words=4, radius=4)


def remove_contaminated(
    spark: SparkSession, docs: DataFrame, sf_dir: Folder
) -> DataFrame:
    """Drop texts with at least 5% of their words in 13-grams shared with the benchmark table."""
    benchmark = read_table(spark, sf_dir, "benchmark")
    return drop_contaminated(docs, benchmark, window_words=13, min_hit_percent=5)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: Folder) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a sequence."""
    return pack_for_training(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("benchmark_decontamination", remove_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: Folder) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed chunks."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
