"""The insults and their disguises here are made up for the tests."""

import itertools
import math
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import assume, given, settings
from hypothesis import strategies as st

from reachmill.llm import queries
from reachmill.llm.corpus import in_fold, read_table
from reachmill.llm.deobfuscation import (
    CharacterModel,
    Deobfuscator,
    build_gap_lattice,
    build_lattice,
    deobfuscate_texts,
    viterbi,
)
from reachmill.llm.toxicity import ToxicityModel, train_toxicity_model, score_toxicity
from reachmill.operators.rows import create_small_dataframe
from tests.llm.corpora import column, documents, generate_text
from tests.support import sort_rows, rows

TRAINING_TEXT = " so it is a tall list of lost toil "
SMALL_MODEL = CharacterModel(
    Counter(TRAINING_TEXT[i : i + 3] for i in range(len(TRAINING_TEXT) - 2))
)

OBFUSCATION_CASES = {
    "The 1d10t, and the M0R0N!": "the idiot and the moron",
    "$tup!d l0s3r": "stupid loser",
    "the i d i o t was": "the idiot was",
    "t.r.a.s.h and c-l-o-w-n.": "trash and clown",
    "stuuuuupid   looooser": "stupid loser",
    "scuum and cllowwn": "scum and clown",
    "p 4 t h 3 t i c": "pathetic",
    "the&&& 2024 | it": "the it",
}


@pytest.fixture(scope="module")
def restorer(spark, sample):
    return Deobfuscator(read_table(spark, sample, "documents"))


@pytest.fixture(scope="module")
def model(spark, restorer):
    texts = [
        (n, generate_text(n, 40) + " idiot moron" * (n % 4 == 0)) for n in range(80)
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(80)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (99, 1),
    ]
    labels_df = create_small_dataframe(spark, labels, "doc_id long, toxic int")
    return train_toxicity_model(documents(spark, texts), labels_df, restorer)


@pytest.fixture(scope="module")
def sample_model(spark, sample, restorer):
    docs, labels_df = (
        read_table(spark, sample, name) for name in ("documents", "labels")
    )
    return train_toxicity_model(docs, labels_df.where(~in_fold(1, folds=3)), restorer)


@pytest.mark.parametrize("context", ["", " ", "st", "zz"])
def test_probabilities_sum_to_one(context):
    chars = {*TRAINING_TEXT, "z"}
    assert sum(
        math.exp(-SMALL_MODEL.costs[context + c]) for c in chars
    ) == pytest.approx(1)


@settings(deadline=None)
@given(st.text("lst10$. ", max_size=5))
def test_viterbi_finds_minimum_cost_path(raw_text):
    def compute_path_cost(path):
        text = re.sub(" +", " ", f" {''.join(candidate for candidate, _ in path)} ")
        ngrams = (text[max(i - 2, 0) : i + 1] for i in range(1, len(text)))
        return sum(channel_cost for _, channel_cost in path) + sum(
            SMALL_MODEL.costs[ngram] for ngram in ngrams
        )

    lattice = build_lattice(raw_text)
    min_cost = min(map(compute_path_cost, itertools.product(*lattice)))
    assert viterbi(lattice, SMALL_MODEL)[1] == pytest.approx(min_cost)


def test_restores_obfuscated_text(spark, restorer):
    restored_df = deobfuscate_texts(
        documents(spark, enumerate(OBFUSCATION_CASES)), restorer
    )
    assert rows(restored_df) == list(enumerate(OBFUSCATION_CASES.values()))


@pytest.mark.parametrize(
    "written, plain",
    [
        *(
            (separator.join("idiot"), "idiot")
            for separator in ("  ", "\t", "\n", "\r\n", ". ", " - ")
        ),
        ("i d  i\to t", "idiot"),
        ("the (i d i o t) was", "the idiot was"),
        ('a "l o s e r"', "a loser"),
        ("you,i d i o t!!!", "you idiot"),
        ("the st up id one", "the stupid one"),
        ("stu pid and id iot", "stupid and idiot"),
    ],
)
def test_removes_separators_within_words(restorer, written, plain):
    assert restorer.restore(written) == plain


def test_preserves_word_boundaries(restorer):
    assert restorer.restore("t h e  i d i o t is a m.o.r.o.n") == "the idiot is a moron"
    assert (
        restorer.restore("it is as pathetic, he was to")
        == "it is as pathetic he was to"
    )


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(["a", "st", "up", "id", "the", "iot", "scu", "m"]), max_size=8
    )
)
def test_gap_decoding_matches_full_lattice_decoding(restorer, words):
    text = " ".join(words)
    assume(not re.search(r"\b\w \w \w\b", text))
    assert (
        restorer.restore(text) == viterbi(build_gap_lattice(text), restorer._model)[0]
    )


def test_decodes_words_written_entirely_in_leetspeak(spark):
    restorer = Deobfuscator(
        documents(spark, [(1, "the ass ate his toast and a pie " * 50)])
    )
    assert (
        restorer.restore("the @$$ 473 his 70457 2024 | 455")
        == "the ass ate his toast ass"
    )


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from([*"aiÉя1@$!_.×  \n", "st", "up", "id"])).map("".join)
    )
)
def test_batch_restore_matches_full_lattice_decoding(restorer, texts):
    normalized_texts = [
        restorer._read_words(text.lower(), maybe_spaced_out=True) for text in texts
    ]
    expected_texts = [
        viterbi(build_gap_lattice(text), restorer._model)[0]
        for text in normalized_texts
    ]
    for restored, expected in zip(
        restorer.restore_all(texts), expected_texts, strict=True
    ):
        # Decodings can tie, so compare their letters, word count and cost instead of exact text.
        assert restored.replace(" ", "") == expected.replace(" ", "")
        assert len(restored) == len(expected)
        costs = [
            viterbi([[(text, 0.0)]], restorer._model)[1]
            for text in (restored, expected)
        ]
        assert costs[0] == pytest.approx(costs[1])


def test_obfuscation_does_not_change_score(spark, restorer, model):
    suffixes = [
        "",
        "idiot moron",
        "1d10t m0r0n",
        "i d i o t  m.o.r.o.n",
        "idiiiiot mooooron",
    ]
    docs = documents(
        spark, enumerate(f"{generate_text(500, 40)} {suffix}" for suffix in suffixes)
    )
    clean_score, plain_score, *obfuscated_scores = (
        score for _, score in rows(score_toxicity(docs, restorer, model))
    )
    assert (
        clean_score < 0.3
        and plain_score > 0.7
        and obfuscated_scores == [plain_score] * 3
    )


@pytest.mark.parametrize("lang", ["de", "en", "es", "fr"])
def test_long_texts_are_scored_by_density(spark, sample, restorer, sample_model, lang):
    texts, langs = (column(sample, "documents", name) for name in ("text", "lang"))
    labels = column(sample, "labels", "toxic")

    def build_text(label, length):
        text = " ".join(
            texts[n] for n in sorted(labels) if (langs[n], labels[n]) == (lang, label)
        )
        return " ".join([text] * (length // len(text) + 1))[:length]

    clean_text = build_text(0, 128_000)
    toxic_passage = build_text(1, 2_000)
    mixed_texts = [
        f"{clean_text[:pos]} {toxic_passage} {clean_text[pos:]}"
        for pos in (0, 64_500, len(clean_text))
    ]
    docs = documents(
        spark, enumerate([clean_text, build_text(1, 128_000), *mixed_texts])
    )
    clean_score, *toxic_scores = (
        score for _, score in rows(score_toxicity(docs, restorer, sample_model))
    )
    assert clean_score < 0.7 <= min(toxic_scores)


def test_dense_insults_score_higher_than_sparse_insults(spark, restorer, model):
    def build_text(every):
        return " ".join(
            generate_text(n, 20) + " idiot" * (n % every == 0) for n in range(1_000)
        )

    docs = documents(spark, enumerate([build_text(every=200), build_text(every=1)]))
    sparse_score, dense_score = (
        score for _, score in rows(score_toxicity(docs, restorer, model))
    )
    assert sparse_score < 0.7 < dense_score


def test_edge_case_rows_score_as_non_toxic(docs, records, restorer, model):
    scores_df = score_toxicity(docs, restorer, model).where("score BETWEEN 0 AND 0.3")
    assert rows(scores_df, "doc_id") == sort_rows(record[:1] for record in records)


def test_all_scores_are_zero_without_toxic_examples(spark, docs, records):
    restorer = Deobfuscator(docs)
    model = train_toxicity_model(
        docs, docs.selectExpr("doc_id", "0 AS toxic"), restorer
    )
    assert rows(score_toxicity(docs, restorer, model), "score") == [(0.0,)] * len(
        records
    )


def test_job_is_accurate_on_held_out_labels(spark, sample):
    labels = column(sample, "labels", "toxic")
    scored_rows = queries.toxicity_scores(spark, sample).collect()
    assert len(scored_rows) == len(column(sample, "documents", "text"))
    clean_predictions, toxic_predictions = (
        [
            row.predicted
            for row in scored_rows
            if row.held_out and labels.get(row.doc_id) == label
        ]
        for label in (0, 1)
    )
    assert np.mean(clean_predictions) < 0.02 and np.mean(toxic_predictions) > 0.8


def test_score_uses_max_of_overall_and_window_density(spark, restorer):
    model = ToxicityModel(
        {" idiot ": 0.9, " mor": 0.5, " moron ": 0.2, " tane": -0.3}, -2.0
    )
    filler_lengths = [[5], [3, 300, 2, 1], [400, 90, 90, 90], [], [1] * 9]
    texts = [
        " idiot moron ".join(
            generate_text(num_words, num_words) for num_words in lengths
        )
        for lengths in filler_lengths
    ]
    for doc_id, score in rows(
        score_toxicity(documents(spark, enumerate(texts)), restorer, model)
    ):
        restored = restorer.restore(texts[doc_id])
        feature_weights, padded = model.weights.items(), f" {restored} "
        matches = [
            (m.start(), w)
            for feature, w in feature_weights
            for m in re.finditer(f"(?={feature})", padded)
        ]
        window_sums = [
            sum(w for pos, w in matches if start <= pos < start + 1_000)
            for start, _ in matches
        ]
        overall_density = sum(w for _, w in matches) * 1_000 / max(len(restored), 1_000)
        assert score == pytest.approx(
            1 / (1 + math.exp(2.0 - max([overall_density, *window_sums])))
        )
