"""Importance resampling of documents to match a target distribution (Xie et al., 2023).

Each text is a bag of word n-grams, hashed into buckets with CRC-32. Each bucket gets the log ratio
of its smoothed frequency in the target to that in the corpus, and a document's *weight* is its
mean log ratio. Adding Gumbel noise and taking the top scores gives a weighted sample without
replacement. Log ratios, weights and scores are scaled by 1,000 and floored to integers.

Words are split on non-alphanumeric ASCII characters, with A to Z lowercased. Tokenization is the
expensive step, so it runs once and the hashed features are materialized.
"""

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat
from zlib import crc32

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import PreTokenizedString, Regex
from tokenizers.pre_tokenizers import Split

from reachmill.errors import SettingsError
from reachmill.llm.batches import Batches, Columns, map_batches, map_texts
from reachmill.llm.corpus import wrap_rows, identity, text_or_empty
from reachmill.llm.ranking import with_rank
from reachmill.operators.joins import join_skewed
from reachmill.sources.workspace import materialize

_WORD_SEPARATOR_PATTERN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]"
# The splitter uses about 100x its input size in memory, so long texts are processed in chunks.
_CHUNK_BYTES = 1 << 16
# Limits the size of the collected histograms and the broadcast log ratios.
MAX_BUCKETS = 1 << 20


@dataclass(frozen=True)
class HashedNgrams:
    """Space-joined n-gram features of 1 to ``longest`` words, hashed into ``buckets`` buckets."""

    longest: int = 2
    buckets: int = 10_000

    @property
    def dtype(self) -> np.dtype:
        return np.min_scalar_type(self.buckets - 1).newbyteorder("<")

    def of_words(self, words: list[bytes], overlap: int) -> bytes:
        """Return the bucket ids of the n-grams that end after the first ``overlap`` words.

        Each n-gram's checksum is computed incrementally from that of its (n-1)-gram prefix.
        """
        checksums = list(map(crc32, words))
        hashes = checksums[overlap:]
        for shift in range(1, self.longest):
            checksums = list(
                map(crc32, words[shift:], map(crc32, repeat(b" "), checksums))
            )
            hashes += checksums[max(overlap - shift, 0) :]
        return (np.array(hashes, np.uint32) % self.buckets).astype(self.dtype).tobytes()


UNIGRAMS_AND_BIGRAMS = HashedNgrams()


def compute_importance_weights(
    docs: DataFrame, target: DataFrame, features: HashedNgrams = UNIGRAMS_AND_BIGRAMS
) -> DataFrame:
    """Return ``doc_id``, ``identity``, ``n_words``, ``n_features`` and ``weight`` for each row.

    ``target`` only needs a ``text`` column. Both histograms count every feature of every row,
    including duplicate rows. Null or empty text has no features and a weight of 0. An empty target
    is treated as a uniform distribution over the buckets; an empty corpus gives an empty result.
    """
    if features.longest < 1 or not 1 <= features.buckets <= MAX_BUCKETS:
        raise SettingsError(
            f"features need a word or more, and 1 to {MAX_BUCKETS} buckets"
        )
    hashed = materialize(_hash_features(docs, features, identity()))
    target_counts = _compute_histogram(_hash_features(target, features), features)
    log_ratios = _compute_log_ratios(
        target_counts, _compute_histogram(hashed, features)
    )
    log_ratios_bc = docs.sparkSession.sparkContext.broadcast(log_ratios)

    def compute_weights(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            bags = [
                np.frombuffer(bag, features.dtype)
                for bag in batch["buckets"].to_pylist()
            ]
            weights = [
                int(log_ratios_bc.value[bag].sum()) // max(len(bag), 1) for bag in bags
            ]
            yield batch["identity"], batch["n_words"], list(map(len, bags)), weights

    identity_type = hashed.schema["identity"].dataType.simpleString()
    schema = f"identity {identity_type}, n_words long, n_features long, weight long"
    return materialize(
        map_batches(hashed, compute_weights, schema).select("identity.doc_id", "*")
    )


def sample_by_weight(
    weights: DataFrame, percent: int = 25, min_words: int = 20, seed: int = 0
) -> DataFrame:
    """Add a ``score`` to every row and a 1-based ``rank`` to sampled rows (null otherwise).

    Samples the top-scoring ``percent`` (rounded down) of the rows with at least ``min_words``.
    Ties are broken by ascending id, nulls last. The noise depends only on the seed and id, so
    duplicate rows tie and get consecutive ranks. Empty input gives an empty result.
    """
    if not 0 <= percent <= 100:
        raise SettingsError("the share to draw must be from 0 to 100 percent")
    scored = weights.withColumn("score", F.col("weight") + _gumbel_noise(seed))
    is_eligible = F.col("n_words") >= min_words
    ranked, count = with_rank(
        scored.where(is_eligible), F.desc("score"), F.asc_nulls_last("doc_id")
    )
    sample_rank = F.when(F.col("rank") <= percent * count // 100, F.col("rank"))
    ineligible = scored.where(~is_eligible)
    return ranked.withColumn("rank", sample_rank).unionByName(
        ineligible, allowMissingColumns=True
    )


def keep_sampled(docs: DataFrame, sampled: DataFrame) -> DataFrame:
    """Return the full rows ranked by ``sample_by_weight``, including all their duplicates."""
    sampled_keys = sampled.where("rank IS NOT NULL").select("identity").distinct()
    return join_skewed(
        wrap_rows(docs, identity()), sampled_keys, "identity", "left_semi"
    ).select("row.*")


def _hash_features(
    texts: DataFrame, features: HashedNgrams, *extra_cols: Column
) -> DataFrame:
    def featurize(batch: list[bytes]) -> Columns:
        splitter = Split(Regex(f"{_WORD_SEPARATOR_PATTERN}+"), behavior="removed")
        word_counts, bags = [], []
        for text in batch:
            word_count, parts, overlap_words = 0, [], []
            for chunk in _split_into_chunks(text.lower()):
                words = overlap_words + _split_words(chunk, splitter)
                word_count += len(words) - len(overlap_words)
                parts.append(features.of_words(words, len(overlap_words)))
                overlap_words = words[max(len(words) + 1 - features.longest, 0) :]
            word_counts.append(word_count)
            bags.append(b"".join(parts))
        return word_counts, bags

    encoded = F.make_valid_utf8(text_or_empty()).cast("binary").alias("text")
    return map_texts(
        texts.select(*extra_cols, encoded), featurize, "n_words long, buckets binary"
    )


def _split_into_chunks(text: bytes) -> Iterator[bytes]:
    """Split the text into chunks at word boundaries."""
    separator_re = re.compile(_WORD_SEPARATOR_PATTERN.encode())
    start = 0
    while separator := separator_re.search(text, start + _CHUNK_BYTES):
        yield text[start : separator.start()]
        start = separator.end()
    yield text[start:]


def _split_words(text: bytes, splitter: Split) -> list[bytes]:
    """Slice the encoded text into words using the splitter's byte offsets."""
    pretokenized = PreTokenizedString(text.decode())
    splitter.pre_tokenize(pretokenized)
    return [
        text[start:end]
        for _, (start, end), _ in pretokenized.get_splits("original", "byte")
    ]


def _compute_histogram(hashed: DataFrame, features: HashedNgrams) -> list[int]:
    def count_features(batches: Batches) -> Iterator[Columns]:
        counts = np.zeros(features.buckets, np.int64)
        for batch in batches:
            bucket_ids = np.frombuffer(
                b"".join(batch["buckets"].to_pylist()), features.dtype
            )
            counts += np.bincount(bucket_ids, minlength=features.buckets)
        nonempty_buckets = np.flatnonzero(counts)
        yield nonempty_buckets, counts[nonempty_buckets]

    partial_counts = map_batches(
        hashed.select("buckets"), count_features, "bucket long, features long"
    )
    totals = dict(partial_counts.groupBy("bucket").sum("features").collect())
    return [totals.get(bucket, 0) for bucket in range(features.buckets)]


def _compute_log_ratios(
    target_counts: list[int], corpus_counts: list[int]
) -> np.ndarray:
    """Compute the target-to-corpus log ratio per bucket, with add-one smoothing on both sides."""
    target_size, corpus_size = (
        float(sum(hist) + len(hist)) for hist in (target_counts, corpus_counts)
    )
    ratios = (
        (t + 1) * corpus_size / ((c + 1) * target_size)
        for t, c in zip(target_counts, corpus_counts)
    )
    return np.array([math.floor(1000 * math.log(ratio)) for ratio in ratios], np.int64)


def _gumbel_noise(seed: int) -> Column:
    key = F.concat(
        F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
    )
    uniform = (
        F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("double") + 0.5
    ) / 2**32
    return F.floor(-1000 * F.ln(-F.ln(uniform)))
