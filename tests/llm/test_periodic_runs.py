import random
import re
from hashlib import sha256

import pytest

from reachmill.errors import SettingsError
from reachmill.llm.periodic_runs import RunRule, find_periodic_runs, compute_run_digests
from tests.llm.corpora import documents, generate_text
from tests.support import sort_rows, rows


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def brute_force_runs(words: list[str], rule: RunRule = RunRule()) -> list[tuple]:
    """Return the start, length and period of every run by comparing words at each candidate period."""
    period_by_span = {}
    for period in range(1, len(words) // rule.min_repeats + 1):
        match_mask = bytes(map(str.__eq__, words, words[period:]))
        for match in re.finditer(
            b"\x01{%d,}" % (rule.shortest(period) - period), match_mask
        ):
            period_by_span.setdefault((match.start(), len(match[0]) + period), period)
    return sorted(
        ((*span, period) for span, period in period_by_span.items()),
        key=lambda run: run[::2],
    )


def collapsed(words: list[str], runs: list[tuple]) -> str:
    dropped_indices = {
        n
        for start, length, period in runs
        for n in range(start + period, start + length)
    }
    return " ".join(
        word for index, word in enumerate(words) if index not in dropped_indices
    )


def summarize_runs(doc_id: int | None, words: list[str], runs: list[tuple]) -> tuple:
    longest = min(runs, key=lambda run: (-run[1], run[0], run[2]), default=None)
    longest_stats = (
        (*longest, 1000 * longest[1] // longest[2]) if longest else (None,) * 4
    )
    texts = "".join(f"{s},{n},{q}\n" for s, n, q in runs), collapsed(words, runs)
    return (
        doc_id,
        len(runs),
        *longest_stats,
        *(sha256(text.encode()).hexdigest() for text in texts),
    )


def generate_nested_repeats(rng: random.Random, depth: int) -> list[str]:
    if not depth:
        return rng.choices("ab", k=rng.randint(1, 4))
    block = generate_nested_repeats(rng, depth - 1) + generate_nested_repeats(
        rng, rng.randrange(depth)
    )
    return (block * 6)[: rng.randint(len(block), 6 * len(block))]


def thue_morse_word(size: int) -> list[str]:
    """Return a Thue-Morse prefix, whose short k-grams recur often but never three times in a row."""
    return ["ab"[index.bit_count() % 2] for index in range(size)]


@pytest.mark.parametrize("rule", [RunRule(), RunRule(2, 2), RunRule(20, 3)])
def test_nested_and_overlapping_runs_match_brute_force(spark, rule):
    rng = random.Random(1)
    texts = [
        sum((generate_nested_repeats(rng, rng.randrange(4)) for _ in "123"), [])
        for _ in range(400)
    ]
    texts += [
        (thue_morse_word(q) * 5)[: 4 * q + extra]
        for q in range(1, 200)
        for extra in (-1, 0)
    ]
    actual_df = find_periodic_runs(
        documents(spark, enumerate(map(" ".join, texts))), rule
    )
    for doc_id, n_words, runs, text in actual_df.collect():
        words = texts[doc_id]
        expected = brute_force_runs(words, rule)
        assert (n_words, runs, text) == (
            len(words),
            expected,
            collapsed(words, expected),
        )


def test_edge_case_digests_match_reference(records, docs):
    # None of the edge-case texts contains a periodic run.
    expected = [
        summarize_runs(doc_id, split_words(text), []) for doc_id, text in records
    ]
    assert rows(compute_run_digests(find_periodic_runs(docs))) == sort_rows(expected)


def test_longest_run_and_digests_match_brute_force(spark):
    texts = ["a a a a a", "a\ta\na\x0ba\x0ca\r a", "a A a a a a", "x y " * 4 + "z " * 8]
    records = [*enumerate(texts), (1, texts[1]), (None, texts[3]), (9, "é\xa0é " * 7)]
    expected = [
        summarize_runs(n, split_words(text), brute_force_runs(split_words(text)))
        for n, text in records
    ]
    assert rows(
        compute_run_digests(find_periodic_runs(documents(spark, records)))
    ) == sort_rows(expected)
    assert expected[3][1:6] == (2, 0, 8, 2, 4_000)


def test_runs_do_not_cross_document_boundaries(spark):
    docs = documents(spark, [(n, "a a a a a") for n in range(30)])
    assert rows(find_periodic_runs(docs), "runs") == [([],)] * 30


def test_scales_to_very_long_runs(spark):
    passage = generate_text(5, 50_000)
    docs = documents(
        spark, [(1, "go " * 1_000_000), (2, " ".join(["lead", *[passage] * 4]))]
    )
    assert rows(find_periodic_runs(docs), "doc_id", "runs", "collapsed") == [
        (1, [(0, 1_000_000, 1)], "go"),
        (2, [(1, 200_000, 50_000)], f"lead {passage}"),
    ]


def test_rejects_min_repeats_below_two(spark):
    with pytest.raises(SettingsError, match="two periods"):
        find_periodic_runs(documents(spark, []), RunRule(min_repeats=1))
