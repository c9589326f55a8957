import tracemalloc
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from reachmill.llm import queries
from reachmill.llm.chain_field import Posterior, chain_positions, minimise
from reachmill.llm.line_traits import (
    NUM_LINE_FEATURES,
    line_traits,
    with_neighbour_features,
)
from reachmill.llm.quality import (
    NUM_FEATURES,
    QualityModel,
    chain_loss,
    label_lines,
    fit_quality_model,
    score_quality,
)
from reachmill.llm.segments import split_lines
from tests.llm.corpora import column, documents, generate_text
from tests.support import assert_same_rows, rows, table

LABEL_SCHEMA = "doc_id bigint, quality bigint"
RANDOM_MODEL = QualityModel.of(np.random.default_rng(0).normal(size=NUM_FEATURES + 4))


def enumerate_labellings(emissions, transitions) -> tuple[np.ndarray, np.ndarray]:
    """Return all label sequences for one chain and their probabilities."""
    labellings = np.array(list(product((0, 1), repeat=len(emissions))))
    transition_scores = [
        sum(transitions[pair] for pair in pairwise(labels)) for labels in labellings
    ]
    potentials = np.exp(labellings @ emissions + transition_scores)
    return labellings, potentials / potentials.sum()


def sentence(seed: int) -> str:
    return f"{generate_text(seed, 8 + seed % 20).capitalize()}."


def junk(seed: int) -> str:
    # Synthetic text that resembles a navigation menu or spam.
    return generate_text(seed, 8 + seed % 20).replace(
        " ", " | " if seed % 2 else "$$$ "
    )


@pytest.fixture(scope="module")
def model(spark):
    def build_text(doc_id: int) -> str:
        seeds = range(doc_id, doc_id + 1 + doc_id % 4)
        return "\n".join(map(sentence if doc_id % 3 else junk, seeds))

    docs = documents(
        spark,
        [(n, build_text(n)) for n in range(150)] + [(1, build_text(1)), (None, None)],
    )
    labels = [(n, int(n % 3 > 0)) for n in range(160)] + [
        (1, 1),
        (None, 0),
        (2, None),
        (4, 7),
    ]
    return fit_quality_model(docs, table(spark, LABEL_SCHEMA, labels), passes=20)


def test_forward_backward_matches_enumeration():
    rng = np.random.default_rng(1)
    sizes = np.array([1, 7, 2, 1, 9, 4])
    emissions = rng.normal(0, 3, sizes.sum())
    transitions = rng.normal(0, 2, (2, 2))
    marginals, pair_marginals = [], []
    for chain_emissions in np.split(emissions, np.cumsum(sizes)[:-1]):
        labellings, probs = enumerate_labellings(chain_emissions, transitions)
        marginals += list(probs @ labellings)
        pair_marginals += [
            np.bincount(2 * a + b, probs) for a, b in pairwise(labellings.T)
        ]
    posterior = Posterior(emissions, transitions, sizes)
    assert posterior.marginals() == pytest.approx(marginals)
    assert posterior.pair_marginals().reshape(-1, 4) == pytest.approx(
        np.array(pair_marginals)
    )


def test_loss_matches_enumeration_and_gradient_matches_finite_differences():
    rng = np.random.default_rng(2)
    line_features = [
        [rng.random(n * NUM_LINE_FEATURES) for n in line_counts]
        for line_counts in ((2, 3), (1,))
    ]
    chains = pa.record_batch({"quality": [[1, 0], [1]], "traits": line_features})
    expected = 0.0
    for parts, labels in zip(line_features, ([1, 1, 0, 0, 0], [1])):
        features = with_neighbour_features(
            np.hstack(parts).reshape(-1, NUM_LINE_FEATURES), np.arange(len(labels))
        )
        labellings, probs = enumerate_labellings(
            features @ RANDOM_MODEL.weights, RANDOM_MODEL.transitions
        )
        expected -= (
            np.log(probs[labellings.tolist().index(labels)]) * len(parts) / len(labels)
        )

    params = np.append(RANDOM_MODEL.weights, RANDOM_MODEL.transitions)
    loss, gradient = chain_loss(chains, RANDOM_MODEL)
    perturbed_losses = [
        chain_loss(chains, QualityModel.of(params + d))[0]
        for d in 1e-7 * np.eye(len(params))
    ]
    assert loss == pytest.approx(expected)
    assert gradient == pytest.approx(
        (np.array(perturbed_losses) - loss) / 1e-7, abs=1e-5
    )


def test_minimise_converges_on_ill_conditioned_quadratic():
    curvature = np.array([1.0, 30.0, 900.0])
    optimum = np.array([3.0, -2.0, 0.5])

    def objective(params):
        return 1 + curvature @ (params - optimum) ** 2, 2 * curvature * (
            params - optimum
        )

    assert minimise(objective, 3, evaluations=50) == pytest.approx(optimum, abs=1e-2)


def test_extracts_line_and_neighbour_features():
    lines = split_lines(pa.array([" Go go go 4!\n\n Go go go 4!", " Go go go 4!"]))
    line_features = line_traits(lines)
    assert line_features[0, :7] ** 2 * 12 == pytest.approx([5, 1, 1, 4, 1, 0, 0])
    assert line_features[0, 10:].tolist() == [0, 1, 1, 0.25, 0.25, 0]
    assert line_features[:, -1].tolist() == [0, 0, 1, 0]
    features = with_neighbour_features(line_features, chain_positions(lines.sizes))
    prev_diff = features[:, -2 * NUM_LINE_FEATURES : -NUM_LINE_FEATURES]
    next_diff = features[:, -NUM_LINE_FEATURES:]
    assert next_diff[0] == pytest.approx(line_features[1] - line_features[0])
    assert prev_diff[2] == pytest.approx(line_features[1] - line_features[2])
    assert not (
        prev_diff[0].any()
        or next_diff[2].any()
        or prev_diff[3].any()
        or next_diff[3].any()
    )


def test_score_is_the_length_weighted_mean_of_enumerated_marginals(spark):
    texts = [
        "One line.",
        f"{sentence(1)}\n\n  {junk(2)}\r\n{sentence(3)}\né é é",
        "a\n",
    ]
    expected = []
    for doc_id, text in enumerate(texts):
        lengths = [len(line.strip()) for line in text.split("\n")]
        features = with_neighbour_features(
            line_traits(split_lines(pa.array([text]))), np.arange(len(lengths))
        )
        labellings, probs = enumerate_labellings(
            features @ RANDOM_MODEL.weights, RANDOM_MODEL.transitions
        )
        marginals = probs @ labellings
        expected.append(
            (
                doc_id,
                np.average(marginals, weights=lengths),
                len(marginals),
                sum(marginals < 0.5),
            )
        )
    actual_df = score_quality(documents(spark, enumerate(texts)), RANDOM_MODEL)
    assert_same_rows(actual_df.collect(), expected)


def test_detects_low_quality_lines_in_high_quality_document(spark, model):
    lines = [
        *map(sentence, range(900, 905)),
        *map(junk, range(905, 908)),
        sentence(908),
    ]
    docs = documents(spark, [(1, "\n".join(lines))])
    labels = [line.endswith(".") for line in lines]
    assert rows(label_lines(docs, model), "line", "text", "good") == [
        *zip(range(9), lines, labels)
    ]
    expected_score = np.average(labels, weights=list(map(len, lines)))
    assert rows(score_quality(docs, model)) == [
        (1, pytest.approx(expected_score, abs=0.05), 9, 3)
    ]


def test_edge_case_scores_are_valid_and_independent_of_partitioning(
    records, docs, model
):
    scores = rows(score_quality(docs, model), "doc_id", "score")
    assert scores == rows(score_quality(docs.repartition(7), model), "doc_id", "score")
    assert len(scores) == len(records) and all(0 <= score <= 1 for _, score in scores)
    assert all(score == 0 for doc_id, score in scores if doc_id in (3, 4, 5))
    assert label_lines(docs, model).count() == sum(
        1 + (t or "").count("\n") for _, t in records
    )


def test_score_includes_every_line_of_long_document(spark, model):
    good_text, bad_text = (
        "\n".join(map(generate_line, range(20_000)))
        for generate_line in (sentence, junk)
    )
    (row,) = score_quality(
        documents(spark, [(1, f"{good_text}\n{bad_text}")]), model
    ).collect()
    assert row.score == pytest.approx(
        len(good_text) / len(good_text + bad_text), abs=0.02
    )


def test_features_are_independent_of_batch_size(monkeypatch):
    lines = split_lines(
        pa.array([f"{sentence(1)}\n{junk(2)}\n\n" * 4, "", f"{junk(3)}\nEnd."])
    )
    chains = pa.record_batch(
        {"quality": [[1]], "traits": [[line_traits(lines).ravel()]]}
    )
    probs = RANDOM_MODEL.chances(lines)
    loss_and_gradient = np.append(*chain_loss(chains, RANDOM_MODEL))
    for batch_size in (1, 2, 5, 13):
        monkeypatch.setattr("reachmill.llm.line_traits._LINES_AT_ONCE", batch_size)
        assert RANDOM_MODEL.chances(lines).tolist() == probs.tolist()
        assert np.append(*chain_loss(chains, RANDOM_MODEL)) == pytest.approx(
            loss_and_gradient
        )


def test_peak_memory_is_bounded_for_many_short_lines():
    lines = split_lines(pa.array(["a\n" * 200_000]))
    tracemalloc.start()
    RANDOM_MODEL.chances(lines)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < 400 * 200_000


def test_model_predicts_uniform_probability_without_training_data(spark, records, docs):
    untrained_model = fit_quality_model(docs, table(spark, LABEL_SCHEMA, []))
    assert rows(
        score_quality(documents(spark, [(1, "text")]), untrained_model), "score"
    ) == [(0.5,)]


def test_held_out_accuracy(spark, sample):
    true_labels = column(sample, "labels", "quality")
    results = queries.quality_scores(spark, sample).collect()
    assert len(results) == len(column(sample, "documents", "text"))
    for label in (0, 1):
        predictions = [
            row.predicted
            for row in results
            if row.held_out and true_labels.get(row.doc_id) == label
        ]
        assert (
            len(predictions) > 10 and predictions.count(label) / len(predictions) >= 0.9
        )
