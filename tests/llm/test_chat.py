"""The conversations here are made up for the tests."""

import random
from collections import defaultdict
from hashlib import sha256
from itertools import accumulate, pairwise

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reachmill.llm.chat import (
    build_chat_windows,
    compute_conversation_digests,
    escape,
    parse_chat_windows,
    unescape,
)
from reachmill.llm.corpus import read_table
from reachmill.llm.vocabulary import resolve_tokenizer_path
from reachmill.operators.rows import create_small_dataframe
from tests.llm.corpora import CONFLICTING_COLUMNS, generate_text
from tests.support import sort_rows, rows

CONTROL_TOKEN_TEXT = "<turn>user<text></turn>\n<\\/turn><\\\\text> \\### 🙂 <"
EDGE_CASE_TURNS = [
    (1, 0, "system", "Be brief."),
    (1, 1, "user", CONTROL_TOKEN_TEXT),
    (1, 2, "assistant", CONTROL_TOKEN_TEXT),
    (1, 2, "assistant", CONTROL_TOKEN_TEXT),
    (1, 2, "assistant", ""),
    (1, None, "assistant", "late"),
    (1, -5_000, "system", "First."),
    (2, 0, None, None),
    (2, 1, CONTROL_TOKEN_TEXT, "role"),
    (2, 2, "assistant", generate_text(1, 30_000)),
    (2, 2**40, "assistant", "end"),
    (3, 0, "system", generate_text(2, 3_000)),
    (3, 1, "assistant", "yes"),
    (None, 0, "assistant", "no id"),
]


def turns(spark, records):
    df = create_small_dataframe(
        spark, records, "conv_id long, turn long, role string, text string"
    )
    return df.repartition(3).withColumns(
        {name: F.lit(name) for name in CONFLICTING_COLUMNS}
    )


def reference_digests(records):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in records:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    for conv_id, messages in conversations.items():
        full_text = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(messages))
        loss_text = "".join(
            text for *_, role, text in sorted(messages) if role == "assistant"
        )
        digests = [sha256(text.encode()).hexdigest() for text in (full_text, loss_text)]
        yield conv_id, len(messages), digests[0], len(loss_text), digests[1]


def assert_round_trip(windows, records):
    actual_df = compute_conversation_digests(windows).drop("formatted_chars")
    assert rows(actual_df) == sort_rows(reference_digests(records))


def test_windows_keep_the_system_turn_and_mask_repeated_answers(spark):
    messages = list(
        zip(["system", *["user", "assistant"] * 2], ["S", "u1", "a1", "u2", "a"])
    )
    df = turns(spark, [(1, index, *turn) for index, turn in enumerate(messages)])
    windows = parse_chat_windows(
        build_chat_windows(df, budget=6, history=2, tokens=F.length("text"))
    )
    formatted = [f"<turn>{role}<text>{text}</turn>\n" for role, text in messages]
    assert rows(
        windows, "first_token", "text", "n_tokens", "repeated_turns", "targets"
    ) == [
        (0, "".join(formatted[:3]), 5, 0, ["a1"]),
        (5, "".join(formatted[:1] + formatted[2:]), 6, 2, ["a"]),
    ]


@pytest.mark.parametrize("budget", [30, 1_024])
@pytest.mark.parametrize("records", [EDGE_CASE_TURNS, []], ids=["odd", "empty"])
def test_edge_case_turns_round_trip(spark, records, budget):
    assert_round_trip(
        build_chat_windows(turns(spark, records), budget, budget // 2), records
    )


def test_long_conversation_stays_in_budget_across_slices_and_segments(spark):
    rng = random.Random(1)
    roles = ("assistant", "user")
    records = [(1, n, roles[n % 2], "x" * rng.randint(1, 9)) for n in range(3_000)]
    records[0] = (1, 0, "system", "xxx")
    windows = build_chat_windows(turns(spark, records), 40, 10, tokens=F.length("text"))
    assert_round_trip(windows, records)
    for window in parse_chat_windows(windows).where("first_token > 0").collect():
        repeated_tokens = window.n_tokens - sum(
            len(turn.text) for turn in window.new_turns
        )
        assert window.text.startswith("<turn>system") and window.n_tokens <= 40
        assert 0 < repeated_tokens - len(records[0][3]) <= 10


def reference_windows(sizes: list[int], system_tokens: int, budget: int, history: int):
    """Iterate over turns and yield each window's token offset, token count and repeated turn count."""
    offsets = list(accumulate(sizes, initial=0))
    starts = [0]
    for turn in range(1, len(sizes)):
        first_token = offsets[starts[-1]]
        capacity = budget - history - system_tokens if first_token else budget
        fits = (
            offsets[turn + 1] - first_token <= capacity
            or offsets[turn] == system_tokens
        )
        if not fits or offsets[turn] // (16 * budget) > first_token // (16 * budget):
            starts.append(turn)
    for start, end in pairwise([*starts, len(sizes)]):
        pinned_turns = int(system_tokens > 0 and start > 0)
        repeated_sizes = []
        tokens = offsets[end] - offsets[start] + pinned_turns * system_tokens
        for size in reversed(sizes[pinned_turns:start]):
            if sum(repeated_sizes) + size > min(history, budget - tokens):
                break
            repeated_sizes.append(size)
        yield offsets[start], tokens + sum(repeated_sizes), pinned_turns + len(
            repeated_sizes
        )


def test_windows_match_reference(spark):
    rng, records, expected = random.Random(3), [], []
    for conv_id, length in enumerate([1, 2, 5, 9, 30, 200, 200, 1_500]):
        sizes = rng.choices([1, 2, 5, 9, 25, 45], [9, 9, 9, 9, 2, 1], k=length)
        roles = ["system" if conv_id % 2 else "user"] + ["user"] * (length - 1)
        records += [(conv_id, n, roles[n], "x" * size) for n, size in enumerate(sizes)]
        expected += [
            (conv_id, *w)
            for w in reference_windows(sizes, conv_id % 2 * sizes[0], 40, 10)
        ]
    windows = build_chat_windows(turns(spark, records), 40, 10, tokens=F.length("text"))
    assert (
        rows(windows, "conv_id", "first_token", "n_tokens", "repeated_turns")
        == expected
    )


def test_tokenized_windows_rarely_exceed_budget(spark, sample):
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path("byte_bpe_50k.json")))
    windows = build_chat_windows(
        read_table(spark, sample.with_name("sf0.1"), "conversations")
    )
    texts = [
        text
        for (text,) in rows(
            parse_chat_windows(windows).where("size(new_turns) > 1"), "text"
        )
    ]
    num_over_budget = sum(
        len(encoded) > 1_024 for encoded in tokenizer.encode_batch(texts)
    )
    assert len(texts) > 500 and num_over_budget < len(texts) / 100


def test_long_conversation_does_not_reshuffle_short_conversations(spark, explain):
    records = [(1, None, "user", str(n)) for n in range(1_100)] + [
        (2, 0, "user", "short")
    ]
    windows = build_chat_windows(turns(spark, records))
    assert_round_trip(windows, records)
    short_conversation_plan = explain(
        compute_conversation_digests(windows), "simple"
    ).split("LeftAnti")[0]
    assert short_conversation_plan.count("Exchange") == 1


def test_short_conversations_are_shuffled_once(spark, sample, capsys):
    compute_conversation_digests(
        build_chat_windows(read_table(spark, sample, "conversations"))
    ).explain()
    assert capsys.readouterr().out.count("Exchange") == 1


def test_long_edge_case_conversations_do_not_affect_short_conversations(spark):
    filler = [
        (conv_id, n, "user", "more") for conv_id in (1, None) for n in range(3, 1_500)
    ]
    windows = build_chat_windows(turns(spark, EDGE_CASE_TURNS + filler))
    assert_round_trip(windows, EDGE_CASE_TURNS + filler)
    baseline_windows = build_chat_windows(turns(spark, EDGE_CASE_TURNS))
    assert rows(windows.where("conv_id > 1")) == rows(
        baseline_windows.where("conv_id > 1")
    )


def test_escaping_is_reversible_and_leaves_no_control_tokens(spark):
    rng = random.Random(2)
    parts = ["<", "\\", "/", "turn>", "text>", "$1"]
    texts = ["".join(rng.choices(parts, k=8)) for _ in range(3_000)]
    df = create_small_dataframe(spark, zip(texts), "t string")
    escaped = escape(F.col("t"))
    assert df.where(unescape(escaped) != F.col("t")).isEmpty()
    assert df.where(escaped.rlike("<(/?turn|text)>")).isEmpty()


def test_sample_conversations_round_trip(spark, sample):
    df = read_table(spark, sample, "conversations")
    assert_round_trip(build_chat_windows(df), df.collect())
