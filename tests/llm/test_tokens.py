"""Test token counting and sequence packing against the tokenizers library's output."""

import json
import random
import struct
import zlib
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from reachmill.llm import queries
from reachmill.llm.packing import FirstFitPacker, assemble_sequences, pack_documents
from reachmill.llm.token_counts import count_tokens
from reachmill.llm.vocabulary import WORD_END, load_vocabulary, resolve_tokenizer_path
from tests.llm.corpora import column, documents
from tests.support import sort_rows, rows

BYTE_BPE = "byte_bpe_50k.json"
WORD_BPE = "word_bpe_49k.json"
FRAGMENTS = st.sampled_from(
    [" ", "  ", "\n", "'s", "'LL", "a", "9", "<|endoftext|>", "İ", "’"]
)


def reference_token_ids(tokenizer_name: str, texts) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(tokenizer_name)))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def assert_gapless(chunks, capacity: int) -> int:
    """Assert that each sequence is contiguous and within capacity; return the sequence count."""
    sequence_lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert all(length <= capacity for length in sequence_lengths.values())
    return len(sequence_lengths)


@pytest.mark.parametrize("name", [BYTE_BPE, WORD_BPE])
@pytest.mark.parametrize("last_code_point", [0x24F, 0x10FFFF])
def test_two_stage_encoding_matches_reference_tokenizer(spark, name, last_code_point):
    vocabulary = load_vocabulary(spark, resolve_tokenizer_path(name))
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(name)))
    chars = st.characters(codec="utf-8", max_codepoint=last_code_point)

    @settings(max_examples=500, deadline=None)
    @given(st.lists(FRAGMENTS | chars).map("".join))
    def assert_token_ids_match(text):
        ids = [
            id_ for word in vocabulary.pre_tokens(text) for id_ in vocabulary.ids(word)
        ]
        assert ids == tokenizer.encode(text, add_special_tokens=False).ids

    assert_token_ids_match()


@pytest.mark.parametrize("last_code_point", [0x24F, 0x10FFFF])
def test_batched_and_per_word_pre_tokenization_match(spark, last_code_point):
    vocabulary = load_vocabulary(spark, resolve_tokenizer_path(WORD_BPE))
    chars = st.characters(codec="utf-8", max_codepoint=last_code_point)

    @settings(max_examples=500, deadline=None)
    @given(st.lists(FRAGMENTS | chars).map("".join))
    def assert_pre_tokens_match(text):
        words = [word.decode() for word in text.encode().split()]
        per_word_tokens = [
            token
            for word in words
            for token in (*vocabulary.pre_tokens(word), WORD_END)
        ]
        assert vocabulary.word_pre_tokens(words) == per_word_tokens
        assert [
            token for token in per_word_tokens if token != WORD_END
        ] == vocabulary.pre_tokens(text)

    assert_pre_tokens_match()


@pytest.mark.parametrize(
    "pattern, by_words",
    [
        (r"'s|\p{L}+|[^\s\p{L}]", True),
        (r"\p{L}+ \p{L}+", False),
        ("a.b", False),
        ("^a", False),
    ],
)
def test_per_word_tokenization_requires_whitespace_independent_pattern(
    spark, tmp_path, pattern, by_words
):
    config = json.loads(resolve_tokenizer_path(WORD_BPE).read_text(encoding="utf-8"))
    config["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"] = pattern
    (tmp_path / "tokenizer.json").write_text(json.dumps(config))
    assert load_vocabulary(spark, tmp_path / "tokenizer.json").by_words is by_words


@pytest.mark.parametrize(
    "letters", [r"\p{L}+|\p{N}", r"[\p{L}]+|[\p{N}]", r"[\p{L}\p{N}]+"]
)
def test_pattern_supports_alternatives_after_unicode_classes(spark, tmp_path, letters):
    config = json.loads(resolve_tokenizer_path(WORD_BPE).read_text(encoding="utf-8"))
    config["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"] = (
        letters + r"|[^\s\p{L}\p{N}]+"
    )
    (tmp_path / "tokenizer.json").write_text(json.dumps(config))
    vocabulary = load_vocabulary(spark, tmp_path / "tokenizer.json")
    assert vocabulary.by_words
    assert vocabulary.word_pre_tokens(["Ab!", "7"]) == [
        "ab",
        "!",
        WORD_END,
        "7",
        WORD_END,
    ]


@pytest.mark.parametrize("name", [BYTE_BPE, WORD_BPE])
def test_packing_matches_reference_tokenizer_on_random_unicode_text(spark, name):
    # Synthetic data: a random mix of scripts, combining marks, whitespace and special tokens.
    edge_cases = [
        "\t",
        "\n",
        "\x0b",
        "\x1c",
        "\x85",
        "\xa0",
        "\u0301",
        "İ",
        "Σ",
        "語",
        "<|endoftext|>",
    ]
    rng = random.Random(1)
    fragments = [*"abcdefghijklmnopqrstuvwxyzAÉ9.<      ", "'s", *edge_cases]
    texts = [
        "".join(rng.choices(fragments, k=size)) for size in (0, 1, 5, 300, 150_000)
    ]
    chunks_df = pack_documents(
        documents(spark, enumerate(texts)), resolve_tokenizer_path(name), 2, 1 << 20
    )
    actual = [
        list(struct.unpack(f"<{c.length}I", c.ids)) for c in sorted(chunks_df.collect())
    ]
    assert actual == [[*ids, 2] for ids in reference_token_ids(name, texts)]


@pytest.mark.parametrize("most_common", [3, 250_000])
def test_token_counts_match_reference_tokenizer(docs, records, most_common):
    encoded = zip(records, reference_token_ids(BYTE_BPE, (text for _, text in records)))
    expected = (
        (doc_id, len((text or "").encode()), len(ids))
        for (doc_id, text), ids in encoded
    )
    assert rows(
        count_tokens(docs, resolve_tokenizer_path(BYTE_BPE), most_common)
    ) == sort_rows(expected)


def test_count_job_flags_documents_over_token_limit(spark, sample):
    texts = column(sample, "documents", "text")
    counts = zip(texts, map(len, reference_token_ids(BYTE_BPE, texts.values())))
    actual = rows(
        queries.document_token_counts(spark, sample), "doc_id", "n_tokens", "over_limit"
    )
    assert actual == sorted((doc_id, count, count > 1024) for doc_id, count in counts)


@given(st.lists(st.integers(1, 20)))
def test_tournament_tree_matches_linear_first_fit(sizes):
    packer = FirstFitPacker(20)
    bins = [0] * len(sizes)
    for size in sizes:
        bin_index = next(i for i, used in enumerate(bins) if used + size <= 20)
        assert packer.place(size) == (bin_index, bins[bin_index])
        bins[bin_index] += size


def test_every_token_is_packed_exactly_once(docs, records):
    chunks = pack_documents(
        docs, resolve_tokenizer_path(WORD_BPE), 2, capacity=100, group_size=5
    ).collect()
    expected = Counter()
    for (doc_id, _), ids in zip(
        records, reference_token_ids(WORD_BPE, (text for _, text in records))
    ):
        ids = [*ids, 2]
        expected.update(
            (doc_id, start, len(ids), *ids[start : start + 100])
            for start in range(0, len(ids), 100)
        )
    actual = (
        (c.doc_id, c.start, c.doc_tokens, *struct.unpack(f"<{c.length}I", c.ids))
        for c in chunks
    )
    assert Counter(actual) == expected
    assert_gapless(chunks, 100)


def test_packs_longest_chunks_first_and_pads_sequences(spark):
    docs = documents(spark, enumerate(["a", "a " * 6, "a " * 3, "a " * 6, "a " * 2]))
    chunks_df = pack_documents(
        docs, resolve_tokenizer_path(WORD_BPE), end_id=2, capacity=10
    )
    ((a,),) = reference_token_ids(WORD_BPE, ["a"])
    assert rows(assemble_sequences(chunks_df, pad_id=0, capacity=10)) == [
        (0, [a, a, a, a, a, a, 2, a, a, 2], [7, 3]),
        (1, [a, a, a, a, a, a, 2, a, 2, 0], [7, 2]),
        (2, [a, a, a, 2], [4]),
    ]


def test_packing_job_achieves_high_utilization(spark, sample):
    texts = column(sample, "documents", "text")
    encoded = {
        doc_id: [*ids, 2]
        for doc_id, ids in zip(texts, reference_token_ids(WORD_BPE, texts.values()))
    }
    chunks = queries.packed_pieces(spark, sample).collect()
    for chunk in chunks:
        ids = encoded[chunk.doc_id][chunk.start : chunk.start + chunk.length]
        assert chunk.ids_crc32 == zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))
    total_tokens = sum(chunk.length for chunk in chunks)
    assert total_tokens == sum(map(len, encoded.values()))
    assert total_tokens > 0.99 * 4096 * assert_gapless(chunks, 4096)
