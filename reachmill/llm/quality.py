"""Document quality scoring with a conditional random field (CRF) that labels lines good or bad.

A line's emission score depends on its own features and those of its neighbours, and adjacent
labels tend to agree. Forward-backward computes each line's probability of being good, and the
document score is the mean of those probabilities, weighted by line length.

Labels are per document, so lines inherit their document's label. The CRF is trained on chains of a
few concatenated documents, which exposes it to transitions between good and bad text. Each training
step is one Spark job that sums the loss and gradient over the chains.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachmill.llm.batches import Batches, Columns, map_batches
from reachmill.llm.chain_field import Posterior, chain_positions, minimise
from reachmill.llm.corpus import doc_id, text_or_empty
from reachmill.llm.line_traits import NUM_LINE_FEATURES, feature_blocks, line_traits
from reachmill.llm.segments import Segments, split_lines
from reachmill.sources.workspace import materialize

NUM_FEATURES = 1 + 3 * NUM_LINE_FEATURES
_DOCUMENTS_PER_CHAIN = 3
_EXAMPLES_PER_TASK = 2_000
# L2 regularization strength, on a scale where each document has weight 1 in the loss.
_REGULARIZATION_STRENGTH = 0.05


@dataclass(frozen=True)
class QualityModel:
    """CRF parameters: the line feature ``weights`` and the 2x2 ``transitions`` score matrix."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def of(cls, parameters: np.ndarray) -> "QualityModel":
        return cls(parameters[:NUM_FEATURES], parameters[NUM_FEATURES:].reshape(2, 2))

    def evidence(self, line_features: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each line's emission score for "good" from its own and neighbouring features."""
        blocks = feature_blocks(line_features, positions)
        return np.concatenate(
            [(features * self.weights).sum(axis=1) for _, features in blocks]
        )

    def chances(self, lines: Segments) -> np.ndarray:
        """Return each line's marginal probability of being good, given the full document."""
        emissions = self.evidence(line_traits(lines), chain_positions(lines.sizes))
        return Posterior(emissions, self.transitions, lines.sizes).marginals()


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = 10_000, passes: int = 50
) -> QualityModel:
    """Fit the CRF on up to ``max_examples`` labelled documents, in at most ``passes`` passes.

    ``labels`` has ``doc_id`` and ``quality`` (1 for good, 0 for bad); other values are ignored.
    Rows are deduplicated by id, keeping the minimum label and the first text in sorted order.
    Examples are sampled by a hash of the id and are not truncated. With no examples, the model
    gives every line probability 0.5.
    """
    sample = _sample_training_examples(docs, labels, max_examples)
    if not (n_examples := sample.count()):
        return QualityModel.of(np.zeros(NUM_FEATURES + 4))
    chain_id = F.pmod("lot", F.lit(math.ceil(n_examples / _DOCUMENTS_PER_CHAIN)))
    members = F.sort_array(F.collect_list(F.struct("lot", "quality", "traits"))).alias(
        "members"
    )
    grouped = (
        sample.groupBy(chain_id)
        .agg(members)
        .select("members.quality", "members.traits")
    )
    chains = materialize(
        grouped.repartition(math.ceil(n_examples / _EXAMPLES_PER_TASK))
    )

    def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        loss, gradient = _compute_total_loss(chains, QualityModel.of(parameters))
        return (
            loss + _REGULARIZATION_STRENGTH * (parameters @ parameters) / 2,
            gradient + _REGULARIZATION_STRENGTH * parameters,
        )

    return QualityModel.of(minimise(objective, NUM_FEATURES + 4, passes))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id``, a ``score`` in [0, 1], ``n_lines`` and ``n_bad_lines`` for each row.

    The score is the expected fraction of good text, weighting each line by its trimmed length in
    characters. It depends only on the full text, so duplicate rows get the same score. Null, empty
    or blank text scores 0. Empty input returns an empty DataFrame.
    """

    def score_batches(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            lines = split_lines(batch["text"])
            probs = model.chances(lines)
            lengths = pc.utf8_length(pc.utf8_trim_whitespace(lines.parts)).to_numpy()
            scores = lines.total(probs * lengths) / np.maximum(lines.total(lengths), 1)
            yield batch["doc_id"], scores, lines.sizes, lines.where(probs < 0.5).sizes

    schema = "doc_id long, score double, n_lines long, n_bad_lines long"
    return map_batches(docs.select(doc_id(), text_or_empty()), score_batches, schema)


def label_lines(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return one row per line: ``doc_id``, zero-based ``line``, ``text``, ``chance`` and ``good``.

    Text is split on line feeds, so null or empty text produces one empty line. A line is labelled
    ``good`` if its probability (``chance``) is at least 0.5.
    """

    def label_batches(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            lines = split_lines(batch["text"])
            probs = model.chances(lines)
            doc_ids = batch["doc_id"].take(lines.owners)
            yield doc_ids, chain_positions(
                lines.sizes
            ), lines.parts, probs, probs >= 0.5

    schema = "doc_id long, line long, text string, chance double, good boolean"
    return map_batches(docs.select(doc_id(), text_or_empty()), label_batches, schema)


def chain_loss(chains: pa.RecordBatch, model: QualityModel) -> tuple[float, np.ndarray]:
    """Return the negative log-likelihood of the chains' labels and its gradient.

    Each chain lists its documents' ``quality`` and ``traits``. Its loss is averaged over lines and
    multiplied by its document count, so that one long mislabelled document cannot dominate.
    """
    doc_counts = pc.list_value_length(chains["quality"]).to_numpy()
    doc_features = chains["traits"].flatten()
    line_counts = pc.list_value_length(doc_features).to_numpy() // NUM_LINE_FEATURES
    chain_lengths = np.add.reduceat(line_counts, np.cumsum(doc_counts) - doc_counts)
    labels = np.repeat(chains["quality"].flatten().to_numpy(), line_counts)
    positions = chain_positions(chain_lengths)
    line_features = doc_features.flatten().to_numpy().reshape(-1, NUM_LINE_FEATURES)

    emissions = model.evidence(line_features, positions)
    pair_ends = np.flatnonzero(positions)
    posterior = Posterior(emissions, model.transitions, chain_lengths)
    chain_weights = doc_counts / chain_lengths
    line_weights = np.repeat(chain_weights, chain_lengths)
    observed = np.bincount(
        2 * labels[pair_ends - 1] + labels[pair_ends],
        line_weights[pair_ends],
        minlength=4,
    )
    expected = line_weights[pair_ends] @ posterior.pair_marginals().reshape(-1, 4)
    gold_score = (
        line_weights * labels
    ) @ emissions + observed @ model.transitions.ravel()
    residuals = line_weights * (posterior.marginals() - labels)
    weight_gradient = sum(
        residuals[block] @ features
        for block, features in feature_blocks(line_features, positions)
    )
    return chain_weights @ posterior.log_totals - gold_score, np.append(
        weight_gradient, expected - observed
    )


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    labels_by_doc = labels.where("quality IN (0, 1)").groupBy(doc_id())
    matched_labels = labels_by_doc.agg(
        F.min("quality").cast("int").alias("quality")
    ).join(docs.select(doc_id()).distinct(), "doc_id")
    sampled_labels = F.broadcast(
        materialize(matched_labels.orderBy(F.xxhash64("doc_id")).limit(max_examples))
    )
    texts = (
        docs.select(doc_id(), text_or_empty())
        .join(sampled_labels, "doc_id")
        .groupBy(F.xxhash64("doc_id", F.lit("chain")).alias("lot"), "quality")
        .agg(F.min("text").alias("text"))
    )

    def extract_features(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            lines = split_lines(batch["text"])
            doc_features = np.split(
                line_traits(lines).ravel(),
                np.cumsum(lines.sizes)[:-1] * NUM_LINE_FEATURES,
            )
            yield batch["lot"], batch["quality"], doc_features

    return materialize(
        map_batches(
            texts, extract_features, "lot long, quality int, traits array<float>"
        )
    )


def _compute_total_loss(
    chains: DataFrame, model: QualityModel
) -> tuple[float, np.ndarray]:
    def sum_loss_and_gradient(batches: Batches) -> Iterator[Columns]:
        batch_results = (np.append(*chain_loss(batch, model)) for batch in batches)
        yield [[sum(batch_results, np.zeros(NUM_FEATURES + 5))]]

    # Collect one row per task, then sort so that the sum does not depend on file order.
    partial_sums = map_batches(
        chains, sum_loss_and_gradient, "sums array<double>"
    ).collect()
    totals = np.sum(sorted(row.sums for row in partial_sums), axis=0)
    return totals[0], totals[1:]
