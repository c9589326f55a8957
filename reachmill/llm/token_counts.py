"""Count tokens per document without generating token ids.

BPE never merges across pre-tokens, so a document's token count is the sum of frequency times
piece count over its distinct pre-tokens. Piece counts are computed once per distinct pre-token in
the corpus and joined to the per-document frequencies in two parts. Common pre-tokens appear in
nearly every document, so a bounded lookup table of them is broadcast for a map-side join. The
rest go through a shuffle join, which is then small and has no hot keys.
"""

import os
from collections import Counter
from collections.abc import Iterator
from itertools import repeat
from operator import mul

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachmill.llm.batches import Batches, Columns, map_batches, map_texts
from reachmill.llm.corpus import doc_id, row_number, text_or_empty
from reachmill.llm.vocabulary import Vocabulary, load_vocabulary
from reachmill.operators.joins import join_skewed
from reachmill.sources.workspace import materialize

# Approximate sample size and maximum pre-token length used to find common pre-tokens.
_SAMPLE_DOCUMENTS = 20_000
_MAX_COMMON_PRE_TOKEN_LENGTH = 32


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str | os.PathLike,
    max_broadcast_rows: int = 250_000,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` per row, including duplicate and null ids.

    Counts match the ``tokenizers`` library on the full text without added special tokens; an
    empty text has zero tokens. ``max_broadcast_rows`` caps the broadcast table. It only affects
    which join handles a pre-token, never the result. Empty input returns an empty DataFrame.
    """
    spark = docs.sparkSession
    vocabulary = load_vocabulary(spark, tokenizer_path)
    common_df = _with_token_counts(
        _find_common_pre_tokens(docs, vocabulary, max_broadcast_rows), vocabulary
    )
    broadcast_counts = spark.sparkContext.broadcast(
        dict(zip(*common_df.toArrow().to_pydict().values()))
    )

    def count_common_tokens(texts: list[str]) -> Columns:
        lookup = broadcast_counts.value
        common_totals = []
        rare_entries = []
        for text in texts:
            frequencies = Counter(vocabulary.pre_tokens(text))
            piece_counts = list(map(lookup.get, frequencies, repeat(0)))
            common_totals.append(sum(map(mul, piece_counts, frequencies.values())))
            rare_entries.append(
                [
                    entry
                    for entry, count in zip(frequencies.items(), piece_counts)
                    if not count
                ]
            )
        return common_totals, rare_entries

    n_bytes = F.octet_length(text_or_empty()).cast("long").alias("n_bytes")
    texts_df = docs.select(row_number(), doc_id(), n_bytes, text_or_empty())
    added_schema = (
        "common_tokens long, rare array<struct<pre_token string, frequency int>>"
    )
    partial_counts_df = materialize(
        map_texts(texts_df, count_common_tokens, added_schema)
    )

    rare_df = partial_counts_df.select("row", F.inline("rare"))
    piece_counts_df = _with_token_counts(
        rare_df.select("pre_token").distinct(), vocabulary
    )
    rare_tokens = F.expr("sum(frequency * pieces) AS rare_tokens")
    rare_totals_df = (
        join_skewed(rare_df, piece_counts_df, "pre_token")
        .groupBy("row")
        .agg(rare_tokens)
    )
    return partial_counts_df.join(rare_totals_df, "row", "left").selectExpr(
        "doc_id", "n_bytes", "common_tokens + coalesce(rare_tokens, 0) AS n_tokens"
    )


def _find_common_pre_tokens(
    docs: DataFrame, vocabulary: Vocabulary, limit: int
) -> DataFrame:
    def count_doc_frequencies(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            doc_frequencies = Counter()
            for text in batch["text"].to_pylist():
                doc_frequencies.update(set(vocabulary.pre_tokens(text)))
            yield list(doc_frequencies), list(doc_frequencies.values())

    sample_df = docs.select(text_or_empty()).sample(
        min(1.0, _SAMPLE_DOCUMENTS / max(docs.count(), 1)), 0
    )
    return (
        map_batches(
            sample_df, count_doc_frequencies, "pre_token string, documents long"
        )
        .where(F.length("pre_token") <= _MAX_COMMON_PRE_TOKEN_LENGTH)
        .groupBy("pre_token")
        .agg(F.sum("documents").alias("documents"))
        .where("documents > 1")
        .orderBy(F.desc("documents"))
        .limit(limit)
        .select("pre_token")
    )


def _with_token_counts(pre_tokens: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    def count_pieces(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            yield batch[0], list(map(vocabulary.piece_count, batch[0].to_pylist()))

    return map_batches(pre_tokens, count_pieces, "pre_token string, pieces long")
