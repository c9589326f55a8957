"""All names, addresses and numbers here are made up for the tests."""

import random
import re
from hashlib import sha256

import numpy as np
import pytest

from reachmill.llm import queries
from reachmill.llm.personal_data import find_personal_data
from reachmill.llm.vocabulary import load_lowercase_words, resolve_tokenizer_path
from reachmill.llm.weak_labels import classify, estimate_accuracies
from reachmill.operators.rows import create_small_dataframe
from tests.llm.corpora import column, documents, generate_text
from tests.support import sort_rows, rows


def digits(span: str) -> list[int]:
    return [int(char) for char in span if char.isdigit()]


def is_card(span: str) -> bool:
    luhn_terms = (
        sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits(span)))
    )
    return 16 <= len(digits(span)) <= 19 and sum(luhn_terms) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda span: max(map(int, span.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda span: 8 <= len(digits(span)) <= 15),
}


def reference_spans(text: str | None) -> list[tuple]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def collect_base_spans(docs) -> list[tuple]:
    results = find_personal_data(docs).collect()
    return sort_rows(
        (doc_id, [span[:3] for span in spans if span.base]) for doc_id, spans in results
    )


def test_edge_case_rows_have_no_spans(docs, records):
    results = find_personal_data(docs).collect()
    assert sort_rows(results) == sort_rows((doc_id, []) for doc_id, _ in records)


def test_base_spans_match_reference_rules(spark):
    parts = [
        *"@.+- (🙂\n",
        "a",
        "a@b.c",
        "1.2.",
        "0255",
        "256",
        "+1 555",
        "4111 1111 ",
        "1111-1111",
    ]
    rng = random.Random(1)
    records = [(n, "".join(rng.choices(parts, k=30))) for n in range(2_000)]
    records += [records[0], (None, records[1][1])]
    expected = sort_rows((doc_id, reference_spans(text)) for doc_id, text in records)
    assert {kind for _, spans in expected for kind, _, _ in spans} == set(
        REFERENCE_RULES
    )
    assert collect_base_spans(documents(spark, records)) == expected


def test_long_inputs_avoid_stack_overflow_and_quadratic_time(spark):
    texts = [
        "1" * 300_000,
        "1 " * 100_000,
        "a" * 300_000 + " @ dot ",
        "a@" + "b." * 100_000,
    ]
    expected = [(0, []), (1, []), (2, []), (3, [("email", 0, 200_001)])]
    assert collect_base_spans(documents(spark, enumerate(texts))) == expected


def test_weak_labels_add_spans_without_false_positives(spark):
    expected = {
        "Dear Alice Johnson, welcome.": [("name", "Alice Johnson")],
        "Please call (212) 555-0142 today.": [("local_phone", "(212) 555-0142")],
        "Her SSN is 219-09-9999.": [("national_id", "219-09-9999")],
        "He lives at 12 Maple Street now.": [("street_address", "12 Maple Street")],
        "Write to jo [at] example [dot] org.": [
            ("spelled_email", "jo [at] example [dot] org")
        ],
        "My card is 4000 1234 9876 5430.": [("card_like", "4000 1234 9876 5430")],
        "Please call +1 (212) 555-0142 today.": [("phone", "+1 (212) 555-0142")],
        "Under the General Public License, version 300.1.2.3.": [],
        "Your order 212-555-0142 has serial 9000123498765431.": [],
        "It was a Sunny Morning.": [],
    }
    texts = list(expected)
    for doc_id, spans in find_personal_data(
        documents(spark, enumerate(texts))
    ).collect():
        assert [(s.kind, texts[doc_id][s.start : s.end]) for s in spans] == expected[
            texts[doc_id]
        ]


def collect_added_spans(spark, texts: list[str]) -> set[tuple[int, str]]:
    words = load_lowercase_words(resolve_tokenizer_path("byte_bpe_50k.json"))
    results = find_personal_data(
        documents(spark, enumerate(texts)), common_words=words
    ).collect()
    return {
        (doc_id, texts[doc_id][span.start : span.end])
        for doc_id, spans in results
        for span in spans
    }


def test_name_spans_exclude_common_words(spark):
    texts = [
        "Yesterday John Smith moved house",
        "the nurse saw Maria Okafor",
        "phone 98765 43210",
    ]
    actual = collect_added_spans(
        spark, [*texts, "contact Customer Support", "call Main Function"]
    )
    assert actual == {(0, "John Smith"), (1, "Maria Okafor"), (2, "98765 43210")}


def test_detects_names_missing_from_gazetteer_when_labelers_abstain(spark):
    rng = random.Random(4)
    names = [generate_text(seed, 2).title() for seed in range(60)]
    non_names = [
        "Customer Support",
        "Main Function",
        "Annual Report",
        "Help Desk",
        "Green Tea",
    ]
    cue_templates = [
        "Dear {}, hello.",
        "please contact {} today",
        "signed {} at noon",
        "then call {} again",
    ]
    neutral_templates = [
        "the nurse saw {} twice",
        "we met {} there",
        "a note from {} came",
    ]
    texts, expected = [], set()
    for doc_id in range(900):
        mention = rng.choice(non_names if doc_id % 3 == 0 else names)
        texts.append(rng.choice(cue_templates + neutral_templates).format(mention))
        if mention in names:
            expected.add((doc_id, mention))
    texts += [
        f"near {generate_text(seed, 2, 'ab ek il om').title()} it rains"
        for seed in range(300)
    ]
    actual = collect_added_spans(spark, texts)
    assert len(actual & expected) >= 0.9 * max(len(actual), len(expected))


def test_probabilities_match_leave_one_out_reference(spark):
    rng = random.Random(5)
    records = [
        (n, *rng.choices([-1, 0, 1], k=2), rng.sample(range(9), 2)) for n in range(60)
    ]
    _, probs = estimate_accuracies(
        np.array([record[1:3] for record in records]), np.ones(60)
    )
    expected = []
    for row_id, _, _, features in records:
        odds = probs[row_id] / (1 - probs[row_id])
        for feature in features:
            margins = (
                2
                * probs[
                    [
                        n
                        for n, *_, row_features in records
                        if n != row_id and feature in row_features
                    ]
                ]
                - 1
            )
            smoothing = 1 + 0.1 * (1 - abs(margins)).sum()
            odds *= (
                (smoothing + margins[margins > 0].sum())
                / (smoothing - margins[margins < 0].sum())
            ) ** 0.5
        expected.append((row_id, pytest.approx(odds / (1 + odds), abs=1e-5)))
    candidates = create_small_dataframe(
        spark, records, "n long, a int, b int, features array<long>"
    )
    assert rows(classify(candidates, ["n"], ["a", "b"]), "n", "probability") == expected


def test_estimates_labeler_accuracies_without_ground_truth():
    rng = np.random.default_rng(1)
    accuracies = np.array([0.95, 0.85, 0.7, 0.6])
    true_labels = rng.choice([-1, 1], (20_000, 1))
    votes = np.where(rng.random((20_000, 4)) < accuracies, true_labels, -true_labels)
    votes *= rng.random(votes.shape) < 0.7
    estimated, _ = estimate_accuracies(*np.unique(votes, axis=0, return_counts=True))
    assert np.abs(estimated - accuracies).max() < 0.03


def test_job_reports_base_spans_and_does_not_flag_plain_prose(spark, sample):
    texts = column(sample, "documents", "text")
    results = queries.personal_data_spans(spark, sample).collect()
    assert len(results) == len(texts) and any(row.spans for row in results)
    for doc_id, *counts, digest, spans in results:
        base_spans = [
            ":".join(map(str, span)) for span in reference_spans(texts[doc_id])
        ]
        assert counts == [
            sum(span.startswith(kind) for span in base_spans)
            for kind in REFERENCE_RULES
        ]
        assert digest == sha256(",".join(base_spans).encode()).hexdigest()
        assert spans.startswith(",".join(base_spans)) and (
            not spans or re.search(r"\d", texts[doc_id])
        )
