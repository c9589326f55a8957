"""Toxicity scoring for text that may contain obfuscated insults.

Texts are deobfuscated first (see ``deobfuscation``). The classifier uses no predefined word list.
It learns *cues*, words and word prefixes that are much more frequent in toxic examples, and uses
their density as features in a sparse logistic regression. Density is computed over both the full
text and a sliding window, so incidental matches do not accumulate in a long clean text and a toxic
passage is not diluted by the surrounding text.
"""

import math
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, Interaction
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachmill.llm.batches import Batches, Columns, map_batches, map_texts
from reachmill.llm.corpus import doc_id, text_or_empty
from reachmill.llm.deobfuscation import Deobfuscator, deobfuscate_texts
from reachmill.operators.rows import union_by_name
from reachmill.sources.workspace import materialize

_STEM_LENGTHS = range(3, 9)
# Density is occurrences per window of this many characters. Shorter texts count as one window.
_WINDOW_SIZE = 1_000
# Regularization strength, divided by the number of examples to get regParam.
_PENALTY = 0.5
_EXAMPLES_PER_TASK = 5_000


@dataclass(frozen=True)
class ToxicityModel:
    """Cue weights and intercept. Cues have a leading space; whole words also have a trailing one."""

    weights: dict[str, float]
    intercept: float


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    deobfuscator: Deobfuscator,
    examples_per_class: int = 5_000,
    max_cues: int = 2_000,
) -> ToxicityModel:
    """Train the classifier on at most ``examples_per_class`` documents from each class.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1); rows with a null are ignored. Examples are
    deduplicated by id and by deobfuscated text, and are toxic if any duplicate is. If either class
    has no examples or no cues are selected, the model scores every text as 0.
    """
    examples = materialize(
        _sample_training_examples(docs, labels, deobfuscator, examples_per_class)
    )
    n_toxic, n_clean = examples.selectExpr(
        "count_if(toxic = 1)", "count_if(toxic = 0)"
    ).first()
    cues = (
        _select_features(examples, n_toxic, n_clean, max_cues)
        if n_toxic and n_clean
        else []
    )
    if not cues:
        return ToxicityModel({}, -math.inf)
    matcher = _FeatureMatcher(cues)
    # Finding the densest window requires weights, so fit initial weights on the full texts.
    initial_weights, _ = _fit(
        examples,
        n_toxic,
        n_clean,
        cues,
        lambda t: (matcher.find(t)[1], _density_per_occurrence(t)),
    )
    weights, intercept = _fit(
        examples,
        n_toxic,
        n_clean,
        cues,
        lambda t: (_find_densest_window(*matcher.find(t), initial_weights), 1.0),
    )
    nonzero_weights = {
        cue: weight for cue, weight in zip(cues, weights.tolist()) if weight
    }
    return ToxicityModel(nonzero_weights, intercept)


def score_toxicity(
    docs: DataFrame, deobfuscator: Deobfuscator, model: ToxicityModel
) -> DataFrame:
    """Return ``doc_id`` and a ``score`` from 0 to 1 per row, including duplicate and null ids.

    The score depends only on the row's full text. It uses the weighted cue density of the whole
    text or of the densest window, whichever is higher. An empty text scores the same as any other
    text without cues. Empty input returns an empty DataFrame.
    """
    matcher = _FeatureMatcher(list(model.weights))
    weights = np.array(list(model.weights.values()))

    def score_text(text: str) -> float:
        starts, cue_indices = matcher.find(text)
        text_density = weights[cue_indices].sum() * _density_per_occurrence(text)
        window_density = weights[
            _find_densest_window(starts, cue_indices, weights)
        ].sum()
        return (
            1 + math.tanh((model.intercept + max(text_density, window_density)) / 2)
        ) / 2

    def score_batch(texts: list[str]) -> Columns:
        return [list(map(score_text, deobfuscator.restore_all(texts)))]

    return map_texts(
        docs.select(doc_id(), text_or_empty()), score_batch, "score double"
    )


class _FeatureMatcher:
    def __init__(self, cues: list[str]):
        self._automaton = ahocorasick.Automaton()
        for index, cue in enumerate(cues):
            self._automaton.add_word(cue, (index, len(cue)))
        self._automaton.make_automaton()

    def find(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offsets and cue indices of all matches, sorted by offset."""
        matches = self._automaton.iter(f" {text} ") if len(self._automaton) else ()
        occurrences = sorted(
            (end + 1 - length, index) for end, (index, length) in matches
        )
        return tuple(np.array(occurrences, np.int64).reshape(-1, 2).T)


def _density_per_occurrence(text: str) -> float:
    """Return one occurrence's contribution to the density of the full text."""
    return _WINDOW_SIZE / max(len(text), _WINDOW_SIZE)


def _find_densest_window(
    starts: np.ndarray, cue_indices: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return the cue indices in the highest-weight window. A window starts at every match."""
    if not len(cue_indices):
        return cue_indices
    prefix_sums = np.concatenate(([0.0], np.cumsum(weights[cue_indices])))
    left = np.searchsorted(starts, starts)
    right = np.searchsorted(starts, starts + _WINDOW_SIZE)
    densest = np.argmax(prefix_sums[right] - prefix_sums[left])
    return cue_indices[left[densest] : right[densest]]


def _fit(
    examples: DataFrame,
    n_toxic: int,
    n_clean: int,
    cues: list[str],
    match_cues: Callable[[str], tuple[np.ndarray, float]],
) -> tuple[np.ndarray, float]:
    """Fit a logistic regression and return its weights and intercept.

    ``match_cues`` returns a text's cue indices and the scale factor to apply to their counts.
    """

    def extract_features(texts: list[str]) -> Columns:
        matches = list(map(match_cues, texts))
        return [[cues[i] for i in indices] for indices, _ in matches], [
            scale for _, scale in matches
        ]

    cues_df = map_texts(examples, extract_features, "cues array<string>, share double")
    counts_df = CountVectorizerModel.from_vocabulary(cues, "cues", "counts").transform(
        cues_df
    )
    features_df = Interaction(
        inputCols=["counts", "share"], outputCol="features"
    ).transform(counts_df)
    # Balance the class weights so that scores do not depend on either class's sampling rate.
    class_weight = F.when(F.col("toxic") == 1, n_clean).otherwise(n_toxic) / (
        n_toxic + n_clean
    )
    weighted_df = features_df.withColumn("weight", class_weight)
    model = LogisticRegression(
        labelCol="toxic",
        weightCol="weight",
        regParam=_PENALTY / (n_toxic + n_clean),
        elasticNetParam=0.7,
        standardization=False,
        maxIter=50,
    ).fit(weighted_df.coalesce(math.ceil((n_toxic + n_clean) / _EXAMPLES_PER_TASK)))
    return model.coefficients.toArray(), model.intercept


def _sample_training_examples(
    docs: DataFrame,
    labels: DataFrame,
    deobfuscator: Deobfuscator,
    examples_per_class: int,
) -> DataFrame:
    doc_labels = (
        labels.where("doc_id IS NOT NULL")
        .groupBy(doc_id())
        .agg(F.max("toxic").alias("toxic"))
    )
    class_dfs = (doc_labels.where(F.col("toxic") == label) for label in (0, 1))
    sampled_labels = union_by_name(
        df.orderBy(F.xxhash64("doc_id")).limit(examples_per_class) for df in class_dfs
    )
    broadcast_labels = F.broadcast(materialize(sampled_labels))
    deobfuscated_df = deobfuscate_texts(
        docs.join(broadcast_labels, "doc_id", "left_semi"), deobfuscator
    )
    by_text = deobfuscated_df.join(broadcast_labels, "doc_id").groupBy(
        F.col("restored").alias("text")
    )
    return by_text.agg(F.max("toxic").cast("int").alias("toxic"))


def _select_features(
    examples: DataFrame, n_toxic: int, n_clean: int, max_cues: int
) -> list[str]:
    """Return the most predictive cues among those found in at least two toxic examples."""

    def count_doc_frequencies(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            counts_by_label = Counter(), Counter()
            for text, label in zip(
                batch["text"].to_pylist(), batch["toxic"].to_pylist()
            ):
                counts_by_label[label].update(_extract_candidate_features(text))
            for label, counts in enumerate(counts_by_label):
                yield list(counts), [label] * len(counts), list(counts.values())

    lift = f"(in_toxic / {n_toxic}) / ((in_clean + 1) / {n_clean + 1})"
    ranked_df = (
        map_batches(
            examples, count_doc_frequencies, "cue string, toxic int, documents long"
        )
        .groupBy("cue")
        .agg(
            F.expr("sum(toxic * documents) AS in_toxic"),
            F.expr("sum((1 - toxic) * documents) AS in_clean"),
        )
        .where(f"in_toxic > 1 AND {lift} > 2")
        .orderBy(F.expr(f"in_toxic * pow(ln({lift}), 2)").desc(), "cue")
    )
    return [row.cue for row in ranked_df.take(max_cues)]


def _extract_candidate_features(text: str) -> set[str]:
    words = {f" {word} " for word in set(text.split())}
    return words.union(word[: length + 1] for length in _STEM_LENGTHS for word in words)
