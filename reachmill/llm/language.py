"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter maps to a fixed random +1/-1 vector. A trigram *binds* its letters by rotating their
vectors by position and multiplying them. A profile *bundles* trigrams by summing their vectors,
weighted by the square root of each count so that repeated lines cannot dominate. A text is assigned
the language whose prototype (the profile of its training text) has the highest cosine similarity.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachmill.errors import SourceError
from reachmill.llm import letters
from reachmill.llm.batches import Batches, Columns, BoundedCache, map_batches, map_texts
from reachmill.llm.corpus import wrap_rows, doc_id, text_or_empty

UNDETERMINED = "und"
MAX_LANGUAGES = 1_000
_TRIGRAMS_PER_TILE = 1_024
# Number of distinct trigrams at which the score threshold is half of min_score.
_HALF_EVIDENCE = 20


@dataclass(frozen=True)
class Prototypes:
    """Sorted language labels and their unit-length prototype vectors."""

    languages: list[str]
    vectors: np.ndarray
    seed: int


class LetterEmbeddings:
    """Letter vectors derived from the seed and code point, so no shared lookup table is needed."""

    def __init__(self, dimensions: int, seed: int):
        self._dimensions, self._seed = dimensions, seed
        self._letters = BoundedCache(self._letter, capacity=20_000)

    def bind(self, trigrams: np.ndarray) -> np.ndarray:
        alphabet, indices = np.unique(
            letters.unpack(trigrams).ravel(), return_inverse=True
        )
        signs = np.array(
            [self._letters[code_point] for code_point in alphabet.tolist()]
        )
        first, second, third = indices.reshape(-1, 3).T
        return (
            np.roll(signs, 2, axis=1)[first]
            * np.roll(signs, 1, axis=1)[second]
            * signs[third]
        )

    def bundle(
        self,
        profiles: np.ndarray,
        trigrams: np.ndarray,
        rows: np.ndarray,
        columns: np.ndarray,
        counts: np.ndarray,
    ) -> None:
        """Add weighted trigram vectors to ``profiles`` in place, given a sparse count matrix.

        Weights are rounded to integers, so the sums are exact regardless of partitioning.
        """
        weights = np.rint(8 * np.sqrt(counts))
        tiles, offsets = np.divmod(columns, _TRIGRAMS_PER_TILE)
        for tile, start in enumerate(range(0, len(trigrams), _TRIGRAMS_PER_TILE)):
            vectors = self.bind(trigrams[start : start + _TRIGRAMS_PER_TILE]).astype(
                profiles.dtype
            )
            dense = np.zeros((len(profiles), len(vectors)), profiles.dtype)
            in_tile = tiles == tile
            dense[rows[in_tile], offsets[in_tile]] = weights[in_tile]
            profiles += dense @ vectors

    def _letter(self, code_point: int) -> np.ndarray:
        rng = np.random.default_rng([self._seed, code_point])
        return rng.integers(0, 2, self._dimensions, np.int8) * 2 - 1


def fit_language_prototypes(
    docs: DataFrame, dimensions: int = 2_048, seed: int = 0
) -> Prototypes:
    """Fit prototypes on the full text of every row with a non-null ``lang``, including duplicates.

    Languages whose texts contain no letters are skipped. Raises ``SourceError`` if there are more
    than ``MAX_LANGUAGES`` languages, which bounds the data that is collected and broadcast.
    """
    embeddings = LetterEmbeddings(dimensions, seed)

    def compute_partial_profiles(batches: Batches) -> Iterator[Columns]:
        sums = defaultdict(lambda: np.zeros(dimensions))
        for batch in batches:
            labels = batch["label"].dictionary_encode()
            trigrams = batch["trigram"].to_numpy()
            counts = batch["count"].to_numpy()
            profiles = np.zeros((len(labels.dictionary), dimensions))
            embeddings.bundle(
                profiles,
                trigrams,
                labels.indices.to_numpy(),
                np.arange(len(batch)),
                counts,
            )
            for label, profile in zip(labels.dictionary.to_pylist(), profiles):
                sums[label] += profile
        yield list(sums), [vector.astype(np.int64) for vector in sums.values()]

    counts = letters.count_trigrams(docs.where("lang IS NOT NULL"), F.col("lang"))
    profile_rows = sorted(
        map_batches(counts, compute_partial_profiles, "lang string, share array<long>")
        .select("lang", F.posexplode("share"))
        .groupBy("lang", "pos")
        .agg(F.sum("col").alias("value"))
        .groupBy("lang")
        .agg(F.expr("sort_array(collect_list(struct(pos, value))).value"))
        .take(MAX_LANGUAGES + 1)
    )
    if len(profile_rows) > MAX_LANGUAGES:
        raise SourceError(
            f"the column lang has more than {MAX_LANGUAGES} different values"
        )
    vectors = np.array([vector for _, vector in profile_rows], float).reshape(
        -1, dimensions
    )
    return Prototypes(
        [language for language, _ in profile_rows], _normalize_vectors(vectors), seed
    )


def identify_language(docs: DataFrame, prototypes: Prototypes) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` per row, including duplicates and null ids.

    The score is the cosine similarity, clipped at 0. Ties go to the first language in sorted
    order. A text with no letters is labelled ``und`` with score 0, as is every text if there are
    no prototypes. Empty input returns an empty DataFrame.
    """
    return _predict_languages(docs.select(doc_id(), text_or_empty()), prototypes).drop(
        "trigrams"
    )


def drop_unidentified(
    docs: DataFrame, prototypes: Prototypes, min_score: float = 0.1
) -> DataFrame:
    """Keep rows whose text contains a letter and matches a known language, preserving all columns.

    Short texts score low in every language, so the threshold rises smoothly towards ``min_score``
    with the number of distinct trigrams. If there are no prototypes to compare against, only texts
    with no letters are dropped.
    """
    if not prototypes.languages:
        return docs.where(text_or_empty().rlike(r"\p{L}"))
    scored = _predict_languages(wrap_rows(docs, text_or_empty()), prototypes)
    is_match = F.col("score") >= min_score * F.expr(
        f"trigrams / (trigrams + {_HALF_EVIDENCE})"
    )
    return scored.where((F.col("lang_pred") != UNDETERMINED) & is_match).select("row.*")


def _predict_languages(df: DataFrame, prototypes: Prototypes) -> DataFrame:
    broadcast_vectors = df.sparkSession.sparkContext.broadcast(prototypes.vectors)
    languages = prototypes.languages
    dimensions = prototypes.vectors.shape[1]
    embeddings = LetterEmbeddings(dimensions, prototypes.seed)

    def find_nearest_language(profile: np.ndarray) -> tuple[str, float]:
        if not languages or not profile.any():
            return UNDETERMINED, 0.0
        similarities = broadcast_vectors.value @ profile
        return languages[similarities.argmax()], float(
            similarities.max().clip(0, 1).round(9)
        )

    def predict(texts: list[str]) -> Columns:
        matches, n_trigrams = [], []
        for block in letters.split_into_blocks(texts):
            profiles = np.zeros((len(block), dimensions), np.float32)
            trigrams, text_indices, *entries = letters.trigram_counts(block)
            embeddings.bundle(profiles, trigrams, text_indices, *entries)
            matches += map(
                find_nearest_language, _normalize_vectors(profiles.astype(float))
            )
            n_trigrams += np.bincount(text_indices, minlength=len(block)).tolist()
        return (
            [language for language, _ in matches],
            [score for _, score in matches],
            n_trigrams,
        )

    return map_texts(df, predict, "lang_pred string, score double, trigrams long")


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
