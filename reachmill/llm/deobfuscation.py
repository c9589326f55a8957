"""Normalize leetspeak, letter spacing and repeated letters with a noisy channel model.

The input is modeled as plain text sent through a channel that may replace a letter with a
look-alike, insert separators between letters, or repeat a letter. The candidate originals of each
observed character form a lattice. The Viterbi algorithm finds the most likely path under the
channel model and a character trigram model of the corpus. Costs are negative natural logarithms.

Decoding runs in two passes so that recurring input is decoded only once: first each word or run
of spaced characters, then each gap between the decoded words, since any gap may split a word.
"""

import math
import re
from collections import Counter
from collections.abc import Mapping
from functools import cached_property
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachmill.llm import letters
from reachmill.llm.batches import BoundedCache, map_texts
from reachmill.llm.corpus import doc_id, text_or_empty
from reachmill.llm.segments import factorize

# Maps each character to the letters it can represent.
LOOK_ALIKES = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "bg",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "il",
    "$": "s",
    "*": "aeiou",
    "+": "t",
    "@": "a",
    "|": "il",
}

# Costs of substituting a look-alike, masking with an asterisk, and inserting a separator.
_SWAP_COST = 1.0
_MASK_COST = 5.0
_SEPARATOR_COST = 1.0
# Costs of doubling a letter (which normal spelling also does) and of repeating it further.
_DOUBLING_COST, _STRETCH_COST = 6.0, 4.0
# Costs of decoding a space, a trailing symbol, or any other symbol as a word boundary.
_SPACE_COST = 6.0
_CLOSING_COST = 4.0
_SYMBOL_COST = 8.0
# Cost of splitting a word that is not spaced letter by letter. High, so normal words rarely merge.
_SPLIT_COST = 8.0
# Per-character cost of a number, since the trigram model does not cover digits.
_DIGIT_COST = math.log(10)

# Matches three or more isolated characters separated by whitespace or punctuation. A match cannot
# start inside a word such as "it's" or "st.u.p.i.d", and extends to the end of its last word.
_ISOLATED_CHAR_PATTERN = r"(?:[^\W_]|[@$]|(?<![\w!])!)(?![^\W_]|[@$])"
_SPACED_OUT = re.compile(
    rf"(?<![^\W_])(?<![@$!])(?<!\w[-.'’*+|_])({_ISOLATED_CHAR_PATTERN}(?:[\W_]+?{_ISOLATED_CHAR_PATTERN}){{2,}}(?:\S*[^\W_])?)"
)
# Looser prefilter that matches every text containing such a run and is much faster in Arrow.
_APART = "[^a-z0-9ß-öø-ÿ]"
_SINGLE = "[[:alnum:][:^ascii:]@$!]"
_MAYBE_SPACED_OUT = f"(^|{_APART})({_SINGLE}{_APART}+){{2}}{_SINGLE}({_APART}|$)"
_SEPARATOR = re.compile(r"([^\w@$!]+)")
# Matches one word, optionally surrounded by punctuation, with no letter three times in a row.
# Such words skip decoding unless they double a letter that is rarely doubled in the language.
_PLAIN_WORD = re.compile(r"[^\w@$!]*+(?!.*([^\W\d_])\1\1)([^\W\d_]++)[^\w@$]*+")

Arc = tuple[str, float]


class CharacterModel:
    """Character trigram model over letters and spaces, with Witten-Bell smoothing."""

    def __init__(self, trigrams: Mapping[str, int]):
        self._counts = Counter()
        self._totals = Counter()
        self._followers = Counter()
        for trigram, count in trigrams.items():
            self._counts.update(
                {trigram: count, trigram[1:]: count, trigram[2:]: count}
            )
        for ngram, count in self._counts.items():
            self._totals[ngram[:-1]] += count
            self._followers[ngram[:-1]] += 1
        self.costs = BoundedCache(
            lambda ngram: -math.log(self._probability(ngram)), capacity=200_000
        )

    def rarely_doubled(self) -> list[str]:
        """Return the letters whose doubling is more likely channel noise than normal spelling."""
        alphabet = (ngram for ngram in self._counts if len(ngram) == 1 and ngram != " ")
        return [
            letter for letter in alphabet if self.costs[2 * letter] > _DOUBLING_COST
        ]

    def _probability(self, ngram: str) -> float:
        if not ngram:
            return 1 / (self._followers[""] + 1)
        backoff_prob = self._probability(ngram[1:])
        n_continuations = self._followers[ngram[:-1]]
        if not n_continuations:
            return backoff_prob
        return (self._counts[ngram] + n_continuations * backoff_prob) / (
            self._totals[ngram[:-1]] + n_continuations
        )


def build_lattice(text: str) -> list[list[Arc]]:
    """Return the candidate decodings and channel costs for each run of identical characters."""
    parts = _SEPARATOR.split(text)
    runs = [
        (char, len(list(run)), part) for part in parts for char, run in groupby(part)
    ]
    separator_counts = Counter(parts[1::2])
    max_separator_count = max(separator_counts.values(), default=0)
    # In a symbol-only word such as "@$$", a final "@" or "$" is not trailing punctuation.
    letter_symbols = "" if any(map(str.isalnum, text)) else "@$"
    lattice = []
    for position, (char, length, part) in enumerate(runs, 1):
        candidates = char if char.isalpha() else LOOK_ALIKES.get(char, "")
        substitution_cost = (
            0.0 if char.isalpha() else _MASK_COST if char == "*" else _SWAP_COST
        )
        repeat_cost = _DOUBLING_COST if length == 2 else _STRETCH_COST
        arcs = [
            (
                letter * count,
                substitution_cost + (repeat_cost if count < length else 0.0),
            )
            for letter in candidates
            for count in range(1, min(length, 3) + 1)
        ]
        if not char.isalpha():
            is_trailing = (
                position == len(runs)
                and not char.isdigit()
                and char not in letter_symbols
            )
            boundary_cost = _CLOSING_COST if is_trailing else _SYMBOL_COST
            if char.isspace():
                # Spaced-out text uses a different separator between words than between letters.
                boundary_cost = (
                    _SPACE_COST
                    if 2 * separator_counts[part] > max_separator_count
                    else 0.0
                )
            arcs.append((" ", boundary_cost))
            if not char.isdigit() and char not in "@$!":
                arcs.append(("", _SEPARATOR_COST))
        lattice.append(arcs)
    return lattice


def build_gap_lattice(words: str) -> list[list[Arc]]:
    """Build a lattice over restored words where each space is a boundary or splits a word."""
    return [
        [(" ", 0.0), ("", _SPLIT_COST)] if char == " " else [(char, 0.0)]
        for char in words
    ]


def viterbi(lattice: list[list[Arc]], model: CharacterModel) -> tuple[str, float]:
    """Return the lowest-cost decoding and its cost, assuming a word boundary at each end."""
    # A state is the last two characters. Paths are linked lists to keep decoding time linear.
    best_paths: dict[str, tuple[float, tuple | None]] = {" ": (0.0, None)}
    for arcs in [*lattice, [(" ", 0.0)]]:
        next_paths = {}
        for state, (path_cost, path) in best_paths.items():
            for label, channel_cost in arcs:
                context, cost = state, path_cost + channel_cost
                for char in label:
                    if char != " " or context[-1] != " ":
                        cost += model.costs[context + char]
                        context = context[-1] + char
                if context not in next_paths or cost < next_paths[context][0]:
                    next_paths[context] = cost, (label, path)
        best_paths = next_paths
    cost, path = min(best_paths.values(), key=lambda candidate: candidate[0])
    labels = []
    while path is not None:
        label, path = path
        labels.append(label)
    return " ".join("".join(reversed(labels)).split()), cost


class Deobfuscator:
    """Decode obfuscated text into its original words, in lowercase.

    The model is trained on the full text of every row in ``docs``. The ``max_trigrams`` most
    frequent trigrams are broadcast, and the rest are smoothed as if unseen.
    """

    def __init__(self, docs: DataFrame, max_trigrams: int = 200_000):
        counts = letters.count_trigrams(docs, F.lit(None))
        table = counts.orderBy(F.desc("count"), "trigram").limit(max_trigrams).toArrow()
        code_points = letters.unpack(table["trigram"].to_numpy()).tolist()
        trigrams = dict(
            zip(("".join(map(chr, p)) for p in code_points), table["count"].to_pylist())
        )
        self._trigrams = docs.sparkSession.sparkContext.broadcast(trigrams)

    def restore(self, text: str) -> str:
        return self.restore_all([text])[0]

    def restore_all(self, texts: list[str]) -> list[str]:
        """Restore each text independently, decoding equivalent gaps only once per batch."""
        lowered = [text.lower() for text in texts]
        maybe_spaced_out = pc.match_substring_regex(
            pa.array(lowered, pa.string()), _MAYBE_SPACED_OUT
        )
        words = map(self._read_words, lowered, maybe_spaced_out.to_pylist())
        return self._read_gaps("\n\n".join(["", *words, ""])).split("\n\n")[1:-1]

    def _read_words(self, text: str, maybe_spaced_out: bool) -> str:
        spans = []
        for index, part in enumerate(
            _SPACED_OUT.split(text) if maybe_spaced_out else [text]
        ):
            spans += [part] if index % 2 else part.split()
        return " ".join(filter(None, map(self._readings.__getitem__, spans)))

    def _read_gaps(self, texts: str) -> str:
        """Decode one gap per group of equivalent gaps, and rewrite those that split a word."""
        starts, ends, group_ids = _find_gaps(texts)
        representatives = np.zeros(group_ids.max(initial=-1) + 1, np.int64)
        replacements = {}
        representatives[group_ids] = np.arange(len(group_ids))
        spans = zip(starts[representatives].tolist(), ends[representatives].tolist())
        for group_id, (start, end) in enumerate(spans):
            before = texts[start - 2 : start].lstrip()
            after = texts[end : end + 2].rstrip()
            if (
                len(decoded := self._gaps[before, texts[start:end], after])
                < end - start
            ):
                replacements[group_id] = decoded
        parts, cursor = [], 0
        for gap in np.flatnonzero(np.isin(group_ids, list(replacements))):
            parts += texts[cursor : starts[gap]], replacements[group_ids[gap]]
            cursor = ends[gap]
        return "".join(parts) + texts[cursor:]

    @cached_property
    def _model(self) -> CharacterModel:
        return CharacterModel(self._trigrams.value)

    @cached_property
    def _gaps(self) -> BoundedCache:
        model = self._model

        def decode_gap(context: tuple[str, str, str]) -> str:
            before, _, after = context
            return viterbi(build_gap_lattice("".join(context)), model)[0][
                len(before) : -len(after)
            ]

        return BoundedCache(decode_gap, capacity=200_000)

    @cached_property
    def _readings(self) -> BoundedCache:
        model = self._model
        rare_double_pattern = re.compile(rf"([ {''.join(model.rarely_doubled())}])\1")

        def decode_span(span: str) -> str:
            if (
                plain_match := _PLAIN_WORD.fullmatch(span)
            ) and not rare_double_pattern.search(span):
                return plain_match[2]
            decoded, cost = viterbi(build_lattice(span), model)
            number_cost = _SYMBOL_COST + _DIGIT_COST * len(span)
            return decoded if cost < number_cost or any(map(str.isalpha, span)) else ""

        return BoundedCache(decode_span, capacity=400_000)


def deobfuscate_texts(docs: DataFrame, deobfuscator: Deobfuscator) -> DataFrame:
    """Return ``doc_id`` and ``restored`` text per row; null or empty text gives an empty string."""
    texts = docs.select(doc_id(), text_or_empty())
    return map_texts(
        texts, lambda batch: [deobfuscator.restore_all(batch)], "restored string"
    )


def _find_gaps(texts: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each gap's start, end and group id. Restored texts need two newlines on each side.

    A gap is the space between two words, including any single-letter words within it. Trigram
    context extends two letters to each side, so identical gaps with the same context share a
    group. A gap with multiple single-letter words gets its own group.
    """
    code_points = np.frombuffer(texts.encode("utf-32-le"), "<i4")
    is_space = code_points == ord(" ")
    spaces = np.flatnonzero(is_space)
    starts = spaces[~is_space[spaces - 2]]
    ends = spaces[~is_space[spaces + 2]] + 1
    widths = ends - starts
    group_ids = factorize(
        np.select([widths == 1, widths == 3], [0, code_points[starts + 1]], -starts)
    )
    for offsets in (starts - 2, ends):
        bigram_ids = factorize(
            code_points[offsets].astype(np.int64) << 32 | code_points[offsets + 1]
        )
        group_ids = factorize(group_ids * len(starts) + bigram_ids)
    return starts, ends, group_ids
