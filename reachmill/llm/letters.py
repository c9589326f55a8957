"""Letter trigram counting for the language profiles and the character language model.

Text is normalized to lowercase letters of any script. Each run of non-letters, and each end of the
text, becomes a single space. A trigram is stored as three code points packed into one integer.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reachmill.llm.batches import Batches, Columns, map_batches
from reachmill.llm.corpus import text_or_empty

_SPACE = ord(" ")
_CODE_BITS = 21
# Small enough that a text index and three letter ranks fit into one 64-bit sort key.
_TEXTS_PER_BLOCK = 256
_MAX_COUNTERS = 500_000


def unpack(trigrams: np.ndarray) -> np.ndarray:
    """Unpack each trigram into a row of three code points."""
    shifts = np.array([2 * _CODE_BITS, _CODE_BITS, 0])
    return (trigrams[:, None] >> shifts) & ((1 << _CODE_BITS) - 1)


def split_into_blocks(texts: list[str]) -> Iterator[list[str]]:
    """Split texts into blocks small enough for ``trigram_counts``."""
    for start in range(0, len(texts), _TEXTS_PER_BLOCK):
        yield texts[start : start + _TEXTS_PER_BLOCK]


def trigram_counts(
    block: list[str],
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Count the trigrams of each text in the block as a sparse matrix in coordinate (COO) format.

    Returns the distinct trigrams, then the row (text), column (trigram) and count of every entry.
    """
    code_points = np.frombuffer(
        "".join(f" {text} " for text in block).encode("utf-32-le"), np.uint32
    )
    seen = np.flatnonzero(np.bincount(code_points))
    normalized = [
        ord(char.lower()[0]) if char.isalpha() else _SPACE for char in map(chr, seen)
    ]
    alphabet, ranks = np.unique(normalized, return_inverse=True)
    rank_lookup = np.zeros(seen[-1] + 1, np.int32)
    rank_lookup[seen] = ranks

    # Collapse spaces (rank 0): keep one only at the start of a text or directly after a letter.
    letters = rank_lookup[code_points]
    lengths = np.array([len(text) + 2 for text in block])
    starts = np.cumsum(lengths) - lengths
    keep_mask = letters != 0
    keep_mask[1:] |= letters[:-1] != 0
    keep_mask[starts] = True
    text_indices = np.repeat(
        np.arange(len(block)), np.add.reduceat(keep_mask, starts, dtype=np.int64)
    )
    letters, radix = letters[keep_mask], len(alphabet)

    keys = (
        (text_indices[2:] * radix + letters[:-2]) * radix + letters[1:-1]
    ) * radix + letters[2:]
    keys, counts = np.unique(
        keys[text_indices[2:] == text_indices[:-2]], return_counts=True
    )
    rows, local_ids = np.divmod(keys, radix**3)
    distinct_ids = np.unique(local_ids)
    first, second, third = (
        alphabet[rank] for rank in np.unravel_index(distinct_ids, (radix,) * 3)
    )
    trigrams = (first << 2 * _CODE_BITS) | (second << _CODE_BITS) | third
    return trigrams, rows, np.searchsorted(distinct_ids, local_ids), counts


def count_trigrams(docs: DataFrame, label: Column) -> DataFrame:
    """Count trigrams per label over the full texts, returning ``label``, ``trigram`` and ``count``.

    Tasks pre-aggregate their counts, so the shuffle does not grow with text or label sizes.
    """
    texts = docs.select(label.cast("string").alias("label"), text_or_empty())
    partial_counts = map_batches(
        texts, _count_partition_trigrams, "label string, trigram long, count long"
    )
    return partial_counts.groupBy("label", "trigram").agg(F.sum("count").alias("count"))


def _count_partition_trigrams(batches: Batches) -> Iterator[Columns]:
    totals: dict[str, Counter] = defaultdict(Counter)

    def flush() -> Iterator[Columns]:
        while totals:
            label, counts = totals.popitem()
            yield [label] * len(counts), list(counts), list(counts.values())

    for batch in batches:
        texts_by_label = defaultdict(list)
        for label, text in zip(batch["label"].to_pylist(), batch["text"].to_pylist()):
            texts_by_label[label].append(text)
        for label, texts in texts_by_label.items():
            for trigrams, _, columns, counts in map(
                trigram_counts, split_into_blocks(texts)
            ):
                sums = np.bincount(columns, counts, len(trigrams)).astype(np.int64)
                totals[label].update(dict(zip(trigrams.tolist(), sums.tolist())))
        if sum(map(len, totals.values())) > _MAX_COUNTERS:
            yield from flush()
    yield from flush()
