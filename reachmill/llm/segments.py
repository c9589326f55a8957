"""Flat Arrow array representation of the lines or words in a batch of texts."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class Segments(NamedTuple):
    """The ordered segments (``parts``) of all texts, each with the index of its source text."""

    parts: pa.Array
    owners: np.ndarray
    texts: int

    @property
    def sizes(self) -> np.ndarray:
        return np.bincount(self.owners, minlength=self.texts)

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum per-segment values for each text."""
        return np.bincount(self.owners, values, self.texts)

    def names(self) -> np.ndarray:
        """Return an integer id per segment, shared only by equal segments of the same text."""
        return factorize(self.owners * len(self.parts) + factorize(self.parts))

    def where(self, mask: np.ndarray) -> "Segments":
        return Segments(self.parts.filter(mask), self.owners[mask], self.texts)

    def joined(self, separator: str | bytes) -> pa.Array:
        """Join each text's segments with the separator."""
        offsets = np.concatenate(([0], np.cumsum(self.sizes))).astype(np.int32)
        lists = pa.ListArray.from_arrays(offsets, self.parts)
        return pc.binary_join(lists, pa.scalar(separator, self.parts.type))


def split_lines(texts: pa.Array) -> Segments:
    """Split texts on line feeds. An empty text yields one empty line."""
    return _flatten_to_segments(pc.split_pattern(texts, "\n"))


def split_words(texts: pa.Array) -> Segments:
    """Split texts on ASCII whitespace, dropping empty segments."""
    segments = _flatten_to_segments(pc.ascii_split_whitespace(texts))
    return segments.where(pc.binary_length(segments.parts).to_numpy() > 0)


def factorize(values: pa.Array | np.ndarray) -> np.ndarray:
    """Dictionary-encode values as 0-based integers in order of first occurrence."""
    return pc.dictionary_encode(values).indices.to_numpy().astype(np.int64)


def _flatten_to_segments(lists: pa.Array) -> Segments:
    return Segments(
        lists.flatten(), pc.list_parent_indices(lists).to_numpy(), len(lists)
    )
