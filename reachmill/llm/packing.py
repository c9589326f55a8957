"""Pack documents into training sequences with first-fit decreasing bin packing (Johnson, 1974).

A document is split only if it is longer than a sequence. Documents are hashed into groups of
roughly equal size, which are packed independently. Spark sorts each group's chunks by descending
length, and a tournament tree over the remaining capacities finds the first sequence that fits.
Chunks are streamed, so a task holds one tree in memory and never all of a group's tokens.
"""

import os
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachmill.errors import SettingsError
from reachmill.llm.batches import (
    Batches,
    Columns,
    BoundedCache,
    map_batches,
    make_worker_cache,
)
from reachmill.llm.corpus import doc_id, text_or_empty
from reachmill.llm.segments import split_words
from reachmill.llm.vocabulary import WORD_END, Vocabulary, load_vocabulary

_PIECE_SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long"
_ID_BYTES = 4
# Just below the size at which a dict would double its hash table.
_WORD_CACHE_SIZE = 340_000
_DOCUMENTS_PER_TASK = 65_536
# Pre-tokens use 30 times the memory of their text, so pre-tokenize in small batches.
_TEXTS_PER_BATCH = 48
# Words stay in Arrow buffers, which use far less memory. Only distinct words are pre-tokenized.
_TEXTS_SPLIT_AT_ONCE, _WORDS_AT_ONCE = 400, 8_192
# No token id ends in byte 0xFF, so the sentinel only matches where it was inserted between ids.
_WORD_END_SENTINEL = b"\xff" * _ID_BYTES
# A sequence id is the group id shifted left by this many bits, plus the index within the group.
_SEQUENCE_BITS = 32


class FirstFitPacker:
    """First-fit packer for equal-capacity bins, backed by a tournament tree of max free space."""

    def __init__(self, capacity: int):
        self._capacity = capacity
        self._leaves = 1
        self._room = [0, capacity]

    def place(self, size: int) -> tuple[int, int]:
        """Place an item in the first bin with enough space and return the bin index and offset."""
        if self._room[1] < size:
            self._double()
        free_space, node = self._room, 1
        while node < self._leaves:
            node = 2 * node if free_space[2 * node] >= size else 2 * node + 1
        placement = node - self._leaves, self._capacity - free_space[node]
        free_space[node] -= size
        while node := node // 2:
            free_space[node] = max(free_space[2 * node], free_space[2 * node + 1])
        return placement

    def _double(self) -> None:
        bins = self._room[self._leaves :] + [self._capacity] * self._leaves
        self._leaves, self._room = len(bins), [0] * len(bins) + bins
        for node in range(self._leaves - 1, 0, -1):
            self._room[node] = max(self._room[2 * node], self._room[2 * node + 1])


def pack_documents(
    docs: DataFrame,
    tokenizer: str | os.PathLike,
    end_id: int,
    capacity: int = 4_096,
    group_size: int = 2_048,
    seed: int = 0,
) -> DataFrame:
    """Return one row per document chunk, with its position in a sequence of ``capacity`` tokens.

    Each document is tokenized in full and followed by ``end_id``, so an empty one is just that id.
    The columns are ``doc_id``, ``start`` (the chunk's token offset in the document), ``length``,
    ``ids`` (little-endian unsigned 32-bit integers), ``doc_tokens``, ``sequence_id`` and
    ``offset``. All rows are packed, including duplicates and null ids. Chunks of equal length are
    ordered by ``doc_id``, ``start`` and ``ids``. ``group_size`` is the mean number of documents
    per group. Empty input returns an empty DataFrame.
    """
    if capacity < 1 or group_size < 1:
        raise SettingsError("the capacity and the group size must be positive")
    n_docs = docs.count()
    n_groups = max(1, round(n_docs / group_size))
    min_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_partitions = max(n_docs // _DOCUMENTS_PER_TASK, min_partitions)
    chunks = _cut(
        docs, load_vocabulary(docs.sparkSession, tokenizer), end_id, capacity, seed
    )
    sorted_chunks = (
        chunks.withColumn("lot", F.pmod("lot", F.lit(n_groups)))
        .repartition(n_partitions, "lot")
        .sortWithinPartitions("lot", F.desc("length"), "doc_id", "start", "ids")
    )

    def pack_partition(batches: Batches) -> Iterator[Columns]:
        current_group, packer = None, None
        for batch in batches:
            sequence_ids, offsets = [], []
            for group, length in zip(
                batch["lot"].to_pylist(), batch["length"].to_pylist()
            ):
                if group != current_group:
                    current_group = group
                    packer = FirstFitPacker(capacity)
                bin_index, offset = packer.place(length)
                sequence_ids.append((group << _SEQUENCE_BITS) + bin_index)
                offsets.append(offset)
            yield *batch.drop_columns("lot").columns, sequence_ids, offsets

    return map_batches(
        sorted_chunks, pack_partition, f"{_PIECE_SCHEMA}, sequence_id long, offset long"
    )


def assemble_sequences(
    chunks: DataFrame, pad_id: int, capacity: int = 4_096
) -> DataFrame:
    """Concatenate packed chunks into rows of ``sequence_id``, ``input_ids`` and chunk ``lengths``.

    Each sequence is padded to ``capacity`` unless its length is already a power of two.
    """
    sorted_chunks = F.expr(
        "sort_array(collect_list(struct(offset, length, ids))) AS pieces"
    )
    sequences = chunks.groupBy("sequence_id").agg(sorted_chunks)

    def concat_and_pad(parts: list[bytes]) -> np.ndarray:
        ids = np.frombuffer(b"".join(parts), "<i4")
        padding = 0 if len(ids).bit_count() == 1 else capacity - len(ids)
        return np.pad(ids, (0, padding), constant_values=pad_id)

    def assemble(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            yield batch["sequence_id"], list(
                map(concat_and_pad, batch["ids"].to_pylist())
            ), batch["length"]

    return map_batches(
        sequences.select("sequence_id", "pieces.ids", "pieces.length"),
        assemble,
        "sequence_id long, input_ids array<int>, lengths array<long>",
    )


def _cut(
    docs: DataFrame, vocabulary: Vocabulary, end_id: int, capacity: int, seed: int
) -> DataFrame:
    def encode_pre_token(pre_token: str) -> bytes:
        if vocabulary.by_words and pre_token == WORD_END:
            return _WORD_END_SENTINEL
        return array("I", vocabulary.ids(pre_token)).tobytes()

    encode = _encode_by_words if vocabulary.by_words else _encode_texts
    get_cache = make_worker_cache(
        docs.sparkSession, lambda: BoundedCache(encode_pre_token, _WORD_CACHE_SIZE)
    )

    def tokenize_and_chunk(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            chunks = []
            encoded = encode(batch["text"], vocabulary, get_cache())
            document_ids = batch["doc_id"].to_pylist()
            group_hashes = batch["lot"].to_pylist()
            for document_id, ids, group_hash in zip(
                document_ids, encoded, group_hashes
            ):
                ids += end_id.to_bytes(_ID_BYTES, "little")
                n_tokens = len(ids) // _ID_BYTES
                for start in range(0, n_tokens, capacity):
                    chunk = ids[start * _ID_BYTES : (start + capacity) * _ID_BYTES]
                    chunks.append(
                        (
                            document_id,
                            start,
                            len(chunk) // _ID_BYTES,
                            chunk,
                            n_tokens,
                            group_hash,
                        )
                    )
            yield list(zip(*chunks))

    group_hash = F.xxhash64(doc_id(), text_or_empty(), F.lit(seed)).alias("lot")
    return map_batches(
        docs.select(doc_id(), text_or_empty(), group_hash),
        tokenize_and_chunk,
        f"{_PIECE_SCHEMA}, lot long",
    )


def _encode_by_words(
    texts: pa.Array, vocabulary: Vocabulary, known: BoundedCache
) -> Iterator[bytes]:
    """Yield the token ids of each text, pre-tokenizing only the distinct words."""
    for start in range(0, len(texts), _TEXTS_SPLIT_AT_ONCE):
        words = split_words(texts[start : start + _TEXTS_SPLIT_AT_ONCE])
        dict_encoded = words.parts.dictionary_encode()
        ids = _encode_words(dict_encoded.dictionary, vocabulary, known).take(
            dict_encoded.indices
        )
        yield from words._replace(parts=ids).joined(b"").to_pylist()


def _encode_words(
    words: pa.Array, vocabulary: Vocabulary, known: BoundedCache
) -> pa.Array:
    ids = []
    for start in range(0, len(words), _WORDS_AT_ONCE):
        word_batch = words[start : start + _WORDS_AT_ONCE].to_numpy(
            zero_copy_only=False
        )
        concatenated = b"".join(
            map(known.__getitem__, vocabulary.word_pre_tokens(word_batch))
        )
        ids += concatenated.split(_WORD_END_SENTINEL)[:-1]
    return pa.array(ids, pa.binary())


def _encode_texts(
    texts: pa.Array, vocabulary: Vocabulary, known: BoundedCache
) -> Iterator[bytes]:
    """Yield the token ids of each text, looking up only the distinct pre-tokens in Python."""
    for start in range(0, len(texts), _TEXTS_PER_BATCH):
        pre_tokenized = list(
            map(
                vocabulary.pre_tokens,
                texts[start : start + _TEXTS_PER_BATCH].to_pylist(),
            )
        )
        pre_tokens = pa.array(pre_tokenized, pa.list_(pa.string()))
        dict_encoded = pre_tokens.values.dictionary_encode()
        distinct = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        ids = pa.array(list(map(known.__getitem__, distinct)), pa.binary()).take(
            dict_encoded.indices
        )
        yield from pc.binary_join(
            pa.ListArray.from_arrays(pre_tokens.offsets, ids), b""
        ).to_pylist()
