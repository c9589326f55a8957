"""Find and collapse periodic runs (tandem repeats) of words using seed-and-extend.

A run of period q matches itself shifted by q, so it lies on the diagonal at lag q. The minimum run
length determines how many words on that diagonal must match, so seeding with k-grams of this
*guaranteed overlap* misses no run. A seed is two occurrences of a k-gram in one document, and is
extended along its diagonal. Seeds inside the range already covered at their lag are skipped.

Pairing all occurrences would be quadratic on the repetitive texts this targets. Instead, lags are
processed in bands, each using the k guaranteed by its minimum lag and ending at lag k. A k-gram
that contains a full period next occurs exactly one period later, so only consecutive occurrences
need pairing, their lag is the smallest period, and a run's first seed is at its start.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachmill.errors import SettingsError
from reachmill.llm.batches import Batches, Columns, map_batches
from reachmill.llm.corpus import doc_id, text_or_empty
from reachmill.llm.segments import factorize, split_words

_UNIQUE_GRAM = -1
_RUNS_SCHEMA = """
    doc_id long, n_words long, runs array<struct<start long, length long, period long>>,
    collapsed string"""


@dataclass(frozen=True)
class RunRule:
    """Run thresholds: at least ``min_words`` words and at least ``min_repeats`` full periods."""

    min_words: int = 6
    min_repeats: int = 4

    def shortest(self, period: int) -> int:
        return max(self.min_words, self.min_repeats * period)

    def guaranteed_overlap(self, lag: int) -> int:
        """Return the minimum self-overlap, in words, of any run with period at least ``lag``."""
        periods = range(lag, max(lag, self.min_words) + 1)
        return min(self.shortest(period) - period for period in periods)


DEFAULT_RUN_RULE = RunRule()


def find_periodic_runs(docs: DataFrame, rule: RunRule = DEFAULT_RUN_RULE) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``runs`` and the ``collapsed`` text for each row.

    Words are split on ASCII whitespace, compared exactly and indexed from 0. Runs are maximal for
    their period, may overlap or nest, and are sorted by ``start``, then ``period``. The collapsed
    text omits every word that follows the first period of a run it belongs to, and joins the
    remaining words with single spaces.

    Rows are processed independently with no shuffle, including duplicates and null ids. Null or
    empty text has no runs and collapses to an empty string. Empty input returns an empty DataFrame.
    """
    if rule.min_repeats < 2:
        raise SettingsError("a run needs at least two periods")

    def find_and_collapse_runs(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            words = split_words(batch["text"])
            word_counts, keep_mask = words.sizes, np.ones(len(words.parts), bool)
            doc_offsets = np.cumsum(word_counts) - word_counts
            runs = [[] for _ in word_counts]
            for start, period, length in sorted(_find_runs(words.names(), rule)):
                doc_index = words.owners[start]
                runs[doc_index].append(
                    (start - int(doc_offsets[doc_index]), length, period)
                )
                keep_mask[start + period : start + length] = False
            yield batch["doc_id"], word_counts, runs, words.where(keep_mask).joined(" ")

    return map_batches(
        docs.select(doc_id(), text_or_empty()), find_and_collapse_runs, _RUNS_SCHEMA
    )


def compute_run_digests(runs_df: DataFrame) -> DataFrame:
    """Return each row's run count, longest run, and SHA-256 digests of its runs and collapsed text.

    Ties for the longest run go to the smallest start, then period; its columns are null if there
    are no runs. ``exponent_milli`` is its number of periods in thousandths.
    """
    longest = "array_min(transform(runs, r -> struct(-r.length AS rank, r.start, r.period, r))).r"
    lines = r"transform(runs, r -> concat_ws(',', r.start, r.length, r.period) || '\n')"
    return runs_df.withColumn("longest", F.expr(longest)).selectExpr(
        "doc_id",
        "CAST(size(runs) AS bigint) AS n_runs",
        "longest.*",
        "1000 * longest.length DIV longest.period AS exponent_milli",
        f"sha2(array_join({lines}, ''), 256) AS runs_sha256",
        "sha2(collapsed, 256) AS collapsed_sha256",
    )


def _find_runs(word_ids: np.ndarray, rule: RunRule) -> Iterator[tuple[int, int, int]]:
    """Yield (start, period, length) for each run. Word ids must not be shared across documents."""
    grams = _index_repeated_grams(word_ids, np.arange(len(word_ids)), len(word_ids))
    gram_size = 1
    min_lag = 1
    covered_until: dict[int, int] = {}
    while (grams != _UNIQUE_GRAM).any():
        overlap = rule.guaranteed_overlap(min_lag)
        while step := min(gram_size, overlap - gram_size):
            grams = _extend_grams(grams, step)
            gram_size = gram_size + step
        for start, lag in _find_seeds(grams, min_lag, gram_size):
            if start >= covered_until.get(lag, 0):
                covered_until[lag] = _find_run_end(word_ids, start + gram_size, lag)
                if (length := covered_until[lag] + lag - start) >= rule.shortest(lag):
                    yield start, lag, length
        min_lag = gram_size + 1


def _index_repeated_grams(
    gram_ids: np.ndarray, positions: np.ndarray, n_words: int
) -> np.ndarray:
    """Return the id of the k-gram starting at each word, or ``_UNIQUE_GRAM`` if not repeated."""
    grams = np.full(n_words, _UNIQUE_GRAM)
    is_repeated = np.bincount(gram_ids)[gram_ids] > 1
    grams[positions[is_repeated]] = gram_ids[is_repeated]
    return grams


def _extend_grams(grams: np.ndarray, step: int) -> np.ndarray:
    """Derive longer k-gram ids from prefix and suffix ids (Karp, Miller and Rosenberg, 1972)."""
    prefixes, suffixes = grams[:-step], grams[step:]
    positions = np.flatnonzero((prefixes != _UNIQUE_GRAM) & (suffixes != _UNIQUE_GRAM))
    return _index_repeated_grams(
        factorize(prefixes[positions] * len(grams) + suffixes[positions]),
        positions,
        len(grams),
    )


def _find_seeds(
    grams: np.ndarray, min_lag: int, max_lag: int
) -> Iterator[tuple[int, int]]:
    """Return sorted (position, lag) pairs for k-grams whose next occurrence is in the lag band."""
    positions = np.flatnonzero(grams != _UNIQUE_GRAM)
    positions = positions[np.argsort(grams[positions], kind="stable")]
    lags = np.zeros(len(grams), np.int64)
    lags[positions[:-1]] = np.diff(positions) * (np.diff(grams[positions]) == 0)
    starts = np.flatnonzero((min_lag <= lags) & (lags <= max_lag))
    return zip(starts.tolist(), lags[starts].tolist())


def _find_run_end(word_ids: np.ndarray, position: int, lag: int) -> int:
    """Return the first index from ``position`` whose word is not repeated ``lag`` words later."""
    stride = 32
    while len(shifted := word_ids[position + lag : position + lag + stride]):
        mismatches = word_ids[position : position + len(shifted)] != shifted
        if mismatches.any():
            return position + int(mismatches.argmax())
        position = position + len(shifted)
        stride = 2 * stride
    return position
