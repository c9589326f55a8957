"""Jobs that run the corpus operators on a folder of Parquet tables with production settings.

The input tables are ``documents`` (doc_id, text, lang), ``labels`` (doc_id, quality, toxic),
``benchmark`` (item_id, text) and ``conversations`` (conv_id, turn, role, text). Document jobs
return results for every document, replacing large outputs with digests.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reachmill.llm.chat import build_chat_windows
from reachmill.llm.contamination import find_contamination
from reachmill.llm.corpus import Folder, doc_id, in_fold, read_table, text_or_empty
from reachmill.llm.deobfuscation import Deobfuscator
from reachmill.llm.exact_copies import find_exact_duplicates
from reachmill.llm.language import identify_language, fit_language_prototypes
from reachmill.llm.packing import pack_documents
from reachmill.llm.periodic_runs import RunRule, find_periodic_runs
from reachmill.llm.personal_data import BASE_KINDS, find_personal_data
from reachmill.llm.quality import fit_quality_model, score_quality
from reachmill.llm.resampling import (
    HashedNgrams,
    sample_by_weight,
    compute_importance_weights,
)
from reachmill.llm.sharding import shard_rows
from reachmill.llm.simhash import find_near_duplicates
from reachmill.llm.token_counts import count_tokens
from reachmill.llm.toxicity import train_toxicity_model, score_toxicity
from reachmill.llm.vocabulary import load_lowercase_words, resolve_tokenizer_path


def toxicity_scores(
    spark: SparkSession, folder: Folder, threshold: float = 0.7
) -> DataFrame:
    """Score each document for toxicity. A third of the labels are ``held_out`` for evaluation."""
    docs = read_table(spark, folder, "documents")
    held_out = in_fold(1, folds=3)
    deobfuscator = Deobfuscator(docs)
    model = train_toxicity_model(
        docs, read_table(spark, folder, "labels").where(~held_out), deobfuscator
    )
    return score_toxicity(docs, deobfuscator, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )


def document_token_counts(
    spark: SparkSession,
    folder: Folder,
    limit: int = 1_024,
    tokenizers: str | None = None,
) -> DataFrame:
    """Count bytes and byte-level BPE tokens per document, and flag those over the token limit."""
    tokenizer_path = resolve_tokenizer_path("byte_bpe_50k.json", tokenizers)
    counts = count_tokens(read_table(spark, folder, "documents"), tokenizer_path)
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def training_windows(spark: SparkSession, folder: Folder) -> DataFrame:
    """Format each conversation as 1,024-token windows with loss masks."""
    return build_chat_windows(read_table(spark, folder, "conversations"))


def packed_pieces(
    spark: SparkSession, folder: Folder, tokenizers: str | None = None
) -> DataFrame:
    """Return each document chunk's position in the packed sequences and the CRC-32 of its ids."""
    return pack_for_training(read_table(spark, folder, "documents"), tokenizers).drop(
        "ids"
    )


def pack_for_training(docs: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """Pack documents into sequences of 4,096 word-BPE tokens, ending each document with id 2."""
    tokenizer_path = resolve_tokenizer_path("word_bpe_49k.json", tokenizers)
    return pack_documents(docs, tokenizer_path, end_id=2, capacity=4_096).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def exact_copy_groups(spark: SparkSession, folder: Folder) -> DataFrame:
    """Return each document with its exact-duplicate group size and the group's retained id."""
    return find_exact_duplicates(read_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: Folder) -> DataFrame:
    """Predict each document's language. A quarter of the corpus is ``held_out`` from training."""
    docs = read_table(spark, folder, "documents")
    held_out = in_fold(2, folds=4)
    predictions = identify_language(
        docs, fit_language_prototypes(docs.where(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def near_copy_components(spark: SparkSession, folder: Folder) -> DataFrame:
    """Return each document's SimHash (4-word shingles) and component at Hamming radius 4."""
    components = find_near_duplicates(
        read_table(spark, folder, "documents"), shingle_words=4, radius=4
    )
    return components.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def benchmark_contamination(spark: SparkSession, folder: Folder) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams; flag overlap of 5% or more."""
    docs, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    item_ids_expr = "array_join(sort_array(CAST(item_ids AS array<string>)), ',')"
    return find_contamination(
        docs, benchmark, window_words=13, min_hit_percent=5
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "CAST(size(item_ids) AS bigint) AS n_items",
        f"sha2({item_ids_expr}, 256) AS items_sha256",
        "contaminated",
    )


def document_shards(spark: SparkSession, folder: Folder, shards: int = 40) -> DataFrame:
    """Assign each document a shard and slot, co-locating identical texts where balance allows.

    ``size`` is the text length in bytes plus 16. Shards are balanced by row count, so ``law`` is
    ``rows``. ``grown_shard`` is null because adding a shard would require a full reshard.
    """
    text = text_or_empty()
    docs = read_table(spark, folder, "documents").select(
        doc_id(),
        (F.octet_length(text).cast("long") + 16).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
    )
    return shard_rows(docs, "digest", shards).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "CAST(NULL AS int) AS grown_shard",
    )


def personal_data_spans(
    spark: SparkSession, folder: Folder, tokenizers: str | None = None
) -> DataFrame:
    """Report PII per document: base span counts and digest, and all spans as ``kind:start:end``."""

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(formatted, ",")

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter("spans", lambda s: s.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    words = load_lowercase_words(
        resolve_tokenizer_path("byte_bpe_50k.json", tokenizers)
    )
    return find_personal_data(
        read_table(spark, folder, "documents"), common_words=words
    ).select(
        "doc_id",
        *map(count_spans, BASE_KINDS),
        F.sha2(format_spans(F.filter("spans", lambda s: s.base)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("spans")).alias("spans"),
    )


def benchmark_like_sample(
    spark: SparkSession, folder: Folder, percent: int = 25
) -> DataFrame:
    """Return each document's benchmark importance weight and score, and its rank if sampled.

    By default, samples 25% of the documents with at least 20 words, using unigrams and bigrams.
    """
    docs, target = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    weights = compute_importance_weights(
        docs, target, HashedNgrams(longest=2, buckets=10_000)
    )
    sampled = sample_by_weight(weights, percent, min_words=20, seed=7)
    return sampled.select("doc_id", "n_features", "weight", "score", "rank")


def quality_scores(
    spark: SparkSession, folder: Folder, threshold: float = 0.5
) -> DataFrame:
    """Estimate each document's fraction of good lines. A third of the labels are ``held_out``."""
    docs = read_table(spark, folder, "documents")
    held_out = in_fold(1, folds=3)
    model = fit_quality_model(
        docs, read_table(spark, folder, "labels").where(~held_out)
    )
    return score_quality(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
        "n_lines",
        "n_bad_lines",
    )


def collapsed_repetitions(spark: SparkSession, folder: Folder) -> DataFrame:
    """Find word sequences repeated four or more times in a row and collapse them in each text."""
    docs = read_table(spark, folder, "documents")
    return find_periodic_runs(docs, RunRule(min_words=6, min_repeats=4))
