"""Benchmark decontamination using a prefix-filtered set similarity join (Xiao et al., 2008).

Benchmark items are split into sliding windows of ``window_words`` words; a shorter item forms a
single window. Each window is represented by its word shingles and their positions. Shingles are
ordered by corpus frequency. A document span that contains enough of a window must include one of
the window's rarest shingles (its prefix), so only those are joined. Length and position filters
then prune the candidates, and the rest are verified word by word.

Broadcast size does not grow with the benchmark. Tasks receive a fixed-size Bloom filter, used
only to drop shingles that cannot match before the join. A word is a sequence of ASCII letters,
digits and non-ASCII characters, with A-Z lowercased.
"""

from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from reachmill.errors import SettingsError
from reachmill.llm.batches import Batches, Columns, map_batches
from reachmill.llm.corpus import identity, row_number, text_or_empty, drop_rejected
from reachmill.operators.hot_keys import detect_hot_keys
from reachmill.operators.joins import join_skewed
from reachmill.sources.workspace import materialize

_SHINGLE_WORDS = 4
_FILTER_BITS = 26
_MATCHES_PER_BATCH = 10_000
# Odd multiplier (2^64 / golden ratio) used to combine word hashes into a shingle hash.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_WORD_TRANSLATION_TABLE = bytes(
    b if b > 0x7F or chr(b).isalnum() else 0x20 for b in range(256)
).lower()


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    min_hit_percent: int = 5,
    containment: float = 1.0,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, ``item_ids`` and ``contaminated`` for every row.

    Empty input produces empty output, and an empty benchmark produces no hits.

    A window matches a document span of the same length if at least a ``containment`` fraction of
    its shingles appear at the same positions; the default requires an exact match. Words inside
    any match count as hits. A document is contaminated if it has hits and they cover at least
    ``min_hit_percent`` of its words. ``item_ids`` lists the distinct matching items, sorted.

    Duplicate rows and rows with a null id are scored like any other. ``benchmark`` must have
    ``item_id`` and ``text`` columns. Items with no words produce no windows; items with a null id
    produce hits but are omitted from ``item_ids``.
    """
    scores = _score_contamination(
        docs, benchmark, window_words, min_hit_percent, containment
    )
    return scores.select(
        "identity.doc_id", "n_words", "n_hit", "item_ids", "contaminated"
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    min_hit_percent: int = 5,
    containment: float = 1.0,
) -> DataFrame:
    """Drop the rows flagged by ``find_contamination``, preserving all input columns."""
    scores = _score_contamination(
        docs, benchmark, window_words, min_hit_percent, containment
    )
    return drop_rejected(
        docs, materialize(scores.where("contaminated").select("identity"))
    )


def _score_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int,
    min_hit_percent: int,
    containment: float,
) -> DataFrame:
    if window_words < 1 or not 0 < containment <= 1:
        raise SettingsError(
            "a window needs a word, and containment is above 0 and at most 1"
        )
    item_windows = materialize(_build_item_windows(benchmark, window_words))
    windows = item_windows.select("words", "shingles").distinct()
    prefixes = materialize(_select_prefix_shingles(windows, docs, containment))
    scan_results = materialize(
        _find_shingle_matches(docs, _Sieve(prefixes), window_words)
    )
    shingle_matches = scan_results.where("shingle IS NOT NULL")
    candidates = join_skewed(
        shingle_matches,
        prefixes,
        "shingle",
        hot=detect_hot_keys(shingle_matches, "shingle"),
        by="row",
    )
    matches = materialize(_verify_candidates(candidates))

    preceding_rows = (
        Window.partitionBy("row")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    new_hit_count = F.col("end") - F.greatest(
        "start", F.max("end").over(preceding_rows)
    )
    hit_counts = (
        matches.select("row", F.greatest(new_hit_count, F.lit(0)).alias("fresh"))
        .groupBy("row")
        .agg(F.sum("fresh").alias("n_hit"))
    )
    matched_windows = matches[["row", "words"]].distinct()
    hot_keys = detect_hot_keys(matches, "words")
    matched_items = (
        join_skewed(matched_windows, item_windows, "words", hot=hot_keys, by="row")
        .groupBy("row")
        .agg(F.expr("sort_array(collect_set(item_id)) AS item_ids"))
    )
    return (
        scan_results.where("shingle IS NULL")
        .join(hit_counts.join(matched_items, "row"), "row", "left")
        .selectExpr(
            "identity",
            "n_words",
            "coalesce(n_hit, 0) AS n_hit",
            "coalesce(item_ids, array()) AS item_ids",
            f"coalesce(100 * n_hit >= {min_hit_percent} * n_words, false) AS contaminated",
        )
    )


def _build_item_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return one row per benchmark window, with ``item_id``, ``words`` and ordered ``shingles``."""

    def generate_windows(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            for row_index, text in enumerate(batch["text"].to_pylist()):
                if words := _split_words(text):
                    size = min(window_words, len(words))
                    width = min(_SHINGLE_WORDS, size)
                    shingles = _hash_shingles(_hash_words(words), width)
                    starts = range(len(words) - size + 1)
                    yield (
                        batch["item_id"].take([row_index] * len(starts)),
                        [words[start : start + size] for start in starts],
                        [
                            shingles[start : start + size - width + 1]
                            for start in starts
                        ],
                    )

    id_type = benchmark.schema["item_id"].dataType.simpleString()
    schema = f"item_id {id_type}, words array<string>, shingles array<long>"
    return map_batches(
        benchmark.select("item_id", text_or_empty()), generate_windows, schema
    )


def _select_prefix_shingles(
    windows: DataFrame, docs: DataFrame, containment: float
) -> DataFrame:
    """Select each window's rarest shingles, taking one more than the allowed mismatch count."""
    window_shingles = windows.selectExpr(
        "words",
        f"least({_SHINGLE_WORDS}, size(words)) AS width",
        "size(shingles) AS shingles",
        f"ceil(size(shingles) * CAST({containment} AS decimal(7, 6))) AS needed",
        "posexplode(shingles) AS (offset, shingle)",
    )
    bloom_filter = _Sieve(window_shingles)

    def count_shingles(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            _, _, shingles = bloom_filter.passing(
                list(map(_split_words, batch["text"].to_pylist()))
            )
            yield np.unique(shingles, return_counts=True)

    partial_counts = map_batches(
        docs.select(text_or_empty()), count_shingles, "shingle long, uses long"
    )
    corpus_counts = partial_counts.groupBy("shingle").agg(F.sum("uses").alias("uses"))
    rarest_first = Window.partitionBy("words").orderBy(
        F.asc_nulls_first("uses"), "offset"
    )
    return (
        join_skewed(window_shingles, corpus_counts, "shingle", "left")
        .withColumn("rarity", F.row_number().over(rarest_first))
        .where("rarity <= shingles - needed + 1 AND uses IS NOT NULL")
        .drop("rarity", "uses")
    )


def _find_shingle_matches(
    docs: DataFrame, bloom_filter: "_Sieve", window_words: int
) -> DataFrame:
    """Emit one null-shingle row per document, plus one row per shingle that passes the filter.

    Each match includes its context words in ``around``, starting at word offset ``first``.
    """

    def scan_batches(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            texts = list(map(_split_words, batch["text"].to_pylist()))
            keys = batch.select(["row", "identity"])
            word_counts = np.array(list(map(len, texts)))
            yield *keys.columns, word_counts, *[[None] * len(texts)] * 4
            matches = bloom_filter.passing(texts)
            for offset in range(0, len(matches[0]), _MATCHES_PER_BATCH):
                doc_indices, positions, shingles = matches[
                    :, offset : offset + _MATCHES_PER_BATCH
                ]
                starts = np.maximum(positions - window_words + 1, 0)
                spans = zip(
                    doc_indices.tolist(),
                    starts.tolist(),
                    (positions + window_words).tolist(),
                )
                contexts = [
                    b" ".join(texts[doc_index][start:end])
                    for doc_index, start, end in spans
                ]
                yield *keys.take(doc_indices).columns, word_counts[
                    doc_indices
                ], shingles, positions, starts, contexts

    keyed_docs = docs.select(row_number(), identity(), text_or_empty())
    schema = (
        "row long, identity struct<doc_id long, text_hash long>, n_words long, "
        "shingle long, position int, first int, around string"
    )
    return map_batches(keyed_docs, scan_batches, schema)


def _verify_candidates(candidates: DataFrame) -> DataFrame:
    span_words = (
        "slice(split(around, ' '), greatest(start - first, 0) + 1, size(words))"
    )
    matches_at_position = "i -> slice(stretch, i, width) = slice(words, i, width)"
    meets_containment = f"needed < shingles AND size(filter(sequence(1, shingles), {matches_at_position})) >= needed"
    return (
        candidates.withColumn("start", F.expr("position - offset"))
        .where("n_words >= size(words)")
        .where("start BETWEEN 0 AND n_words - size(words)")
        .withColumn("stretch", F.expr(span_words))
        .where(f"stretch = words OR {meets_containment}")
        .selectExpr("row", "start", "start + size(words) AS end", "words")
    )


class _Sieve:
    """Single-hash Bloom filter over shingles, with no false negatives and few false positives."""

    def __init__(self, target_shingles: DataFrame):
        def build_partial_bitmap(batches: Batches) -> Iterator[Columns]:
            bits = np.zeros(1 << _FILTER_BITS - 3, np.uint8)
            widths = set()
            for batch in batches:
                np.bitwise_or.at(bits, *self._slots(batch["shingle"].to_numpy()))
                widths.update(batch["width"].unique().to_pylist())
            nonzero = np.flatnonzero(bits)
            yield [nonzero.astype(np.int32).tobytes()], [bits[nonzero].tobytes()], [
                list(widths)
            ]

        # Each byte of the filter is set by a single task, which also bounds the data collected.
        byte_index = F.shiftrightunsigned("shingle", 64 - _FILTER_BITS + 3)
        partitioned = target_shingles.select("shingle", "width").repartition(byte_index)
        bits = np.zeros(1 << _FILTER_BITS - 3, np.uint8)
        self._widths = set()
        partial_bitmaps = map_batches(
            partitioned,
            build_partial_bitmap,
            "places binary, bytes binary, widths array<int>",
        )
        for byte_indices, values, widths in partial_bitmaps.collect():
            bits[np.frombuffer(byte_indices, np.int32)] = np.frombuffer(
                values, np.uint8
            )
            self._widths.update(widths)
        self._bits = target_shingles.sparkSession.sparkContext.broadcast(bits)

    def passing(self, texts: list[list[bytes]]) -> np.ndarray:
        """Return a 3 x N array of document index, word position and hash for shingles that pass."""
        hashes = _hash_words(chain.from_iterable(texts))
        word_counts = list(map(len, texts))
        ends = np.cumsum(word_counts)
        matches = [np.empty((3, 0), np.int64)]
        for width in self._widths:
            shingles = _hash_shingles(hashes, width)
            byte_indices, masks = self._slots(shingles)
            offsets = np.flatnonzero(self._bits.value[byte_indices] & masks)
            doc_indices = np.searchsorted(ends, offsets, side="right")
            candidates = np.array(
                [
                    doc_indices,
                    offsets - (ends - word_counts)[doc_indices],
                    shingles[offsets],
                ]
            )
            matches.append(candidates[:, offsets + width <= ends[doc_indices]])
        return np.hstack(matches)

    @staticmethod
    def _slots(shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        bit_indices = (shingles.view(np.uint64) >> 64 - _FILTER_BITS).astype(np.int64)
        return bit_indices >> 3, (1 << (bit_indices & 7)).astype(np.uint8)


def _split_words(text: str) -> list[bytes]:
    return text.encode().translate(_WORD_TRANSLATION_TABLE).split()


def _hash_words(words: Iterable[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh64_intdigest, words), np.uint64)


def _hash_shingles(hashes: np.ndarray, width: int) -> np.ndarray:
    combined = np.zeros(max(len(hashes) - width + 1, 0), np.uint64)
    for offset in range(width):
        combined = (
            combined + hashes[offset : offset + len(combined)]
        ) * _HASH_MULTIPLIER
    return combined.view(np.int64)
