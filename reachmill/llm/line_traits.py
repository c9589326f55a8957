"""Language-independent numeric features for lines of text, computed without word lists."""

import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reachmill.llm.segments import Segments, split_words

_LOWER, _UPPER, _DIGIT, _SPACE, _STOP, _PAUSE, _SYMBOL = range(_KINDS := 7)
# Sentence-ending punctuation, and other punctuation common in prose.
_SENTENCE_TERMINATORS = ".!?…。！？।"
_INNER_PUNCTUATION = ",;:'\"()-‘’“”«»–—、，"

NUM_LINE_FEATURES = _KINDS + 9
# Bounds memory use: feature extraction needs over a kilobyte per line, however short the line.
_LINES_AT_ONCE = 16_384


def line_traits(lines: Segments) -> np.ndarray:
    """Return one row of ``NUM_LINE_FEATURES`` features per line, most of them in [0, 1]."""
    features = np.empty((len(lines.parts), NUM_LINE_FEATURES), np.float32)
    is_duplicate = _flag_repeats(lines.names())
    for block in _block_slices(len(features)):
        features[block] = _extract_line_features(
            lines.parts[block], is_duplicate[block]
        )
    return features


def feature_blocks(
    line_features: np.ndarray, positions: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield ``with_neighbour_features`` in bounded blocks, as (line slice, features) pairs."""
    for block in _block_slices(len(line_features)):
        context = slice(max(block.start - 1, 0), block.stop + 1)
        features = with_neighbour_features(line_features[context], positions[context])
        yield block, features[block.start - context.start : block.stop - context.start]


def with_neighbour_features(
    line_features: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    """Return a bias term, each line's features, and the deltas to the previous and next lines.

    ``positions`` is each line's zero-based index in its chain. A missing neighbour has delta 0.
    """
    features = line_features.astype(float)
    deltas = np.diff(features, axis=0, prepend=features[:1]) * (positions > 0)[:, None]
    return np.column_stack(
        [np.ones(len(features)), features, -deltas, np.roll(deltas, -1, axis=0)]
    )


def _block_slices(n_lines: int) -> Iterator[slice]:
    return (
        slice(start, start + _LINES_AT_ONCE)
        for start in range(0, n_lines, _LINES_AT_ONCE)
    )


def _extract_line_features(lines: pa.Array, is_duplicate: np.ndarray) -> np.ndarray:
    lengths = pc.utf8_length(lines).to_numpy()
    words = split_words(lines)
    classes = _classify_characters(lines)
    line_indices = np.repeat(np.arange(len(lengths)), lengths)
    counts = np.bincount(
        line_indices * _KINDS + classes, minlength=len(lengths) * _KINDS
    )
    class_ratios = counts.reshape(-1, _KINDS) / np.maximum(lengths, 1)[:, None]
    first_class, last_class = _get_boundary_classes(classes, line_indices, len(lengths))
    word_ids = words.names()
    n_words = np.maximum(words.sizes, 1)
    return np.column_stack(
        [
            np.sqrt(class_ratios),
            np.log1p(lengths) / 8,
            1 / n_words,
            np.log1p(lengths / n_words) / 2,
            words.sizes == 0,
            first_class == _UPPER,
            last_class == _STOP,
            words.total(_flag_repeats(word_ids)) / n_words,
            words.total(np.diff(word_ids, prepend=-1) == 0) / n_words,
            is_duplicate & (words.sizes > 0),
        ]
    )


def _classify_characters(lines: pa.Array) -> np.ndarray:
    code_points = np.frombuffer("".join(lines.to_pylist()).encode("utf-32-le"), "<u4")
    counts = np.bincount(code_points, minlength=1)
    class_lookup = np.zeros(len(counts), np.int8)
    class_lookup[counts > 0] = [
        _classify_character(chr(code)) for code in np.flatnonzero(counts)
    ]
    return class_lookup[code_points]


def _classify_character(character: str) -> int:
    category = unicodedata.category(character)
    if category[0] in "LM":
        return _UPPER if category == "Lu" else _LOWER
    if category[0] == "N":
        return _DIGIT
    if character.isspace():
        return _SPACE
    return (
        _STOP
        if character in _SENTENCE_TERMINATORS
        else _PAUSE if character in _INNER_PUNCTUATION else _SYMBOL
    )


def _get_boundary_classes(
    classes: np.ndarray, line_indices: np.ndarray, n_lines: int
) -> np.ndarray:
    """Return the classes of each line's first and last non-space character; ``_SPACE`` if blank."""
    non_space = classes != _SPACE
    counts = np.bincount(line_indices[non_space], minlength=n_lines)
    boundaries = np.full((2, n_lines), _SPACE)
    ends = np.cumsum(counts)
    boundaries[:, counts > 0] = classes[non_space][
        np.stack([ends - counts, ends - 1])[:, counts > 0]
    ]
    return boundaries


def _flag_repeats(ids: np.ndarray) -> np.ndarray:
    """Flag repeated ids with a running maximum. Ids must increase in order of first occurrence."""
    return np.diff(np.maximum.accumulate(ids), prepend=-1) == 0
