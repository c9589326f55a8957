"""A byte-level BPE tokenizer with separate pre-tokenization and encoding, to avoid repeated work.

Pre-tokenization splits a text into pre-tokens, and encoding maps each pre-token to ids regardless
of context. Together they produce the same ids as the ``tokenizers`` library without added special
tokens. A special token's string inside a text is encoded as that token, as in the library's default.
"""

import json
import os
import re
import unicodedata
from codecs import charmap_decode
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from reachmill.errors import SettingsError

# The regex built into the library's ByteLevel pre-tokenizer.
_BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Plain text: Latin letters and common punctuation. These are already NFC, stay Latin when lowercased
# and are classified the same by every regex engine, so Python's much faster ``re`` can split them.
_PLAIN_CODE_POINTS = [*range(0x1C), *range(0x20, 0x180), *range(0x2010, 0x2028), 0x20AC]
_NON_PLAIN_PATTERN = re.compile(
    f"[^{re.escape(''.join(map(chr, _PLAIN_CODE_POINTS)))}]"
)
_COMPOSE = {"type": "NFC"}
_LOWER_CASE = {"type": "Lowercase"}
_COLLAPSE_SPACES = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}

# Matches patterns that neither consume nor inspect whitespace: alternations of literals, letter
# and number classes, and classes that exclude whitespace. Groups must be non-capturing: a capturing
# group inside a possessive repeat raises ``SystemError`` in some versions of ``re``.
_WITHIN_WORD_PATTERN = re.compile(
    r"(?:\[\^\\s[^\]]*\]|\[?(?:\\p\{[LN]\})+\]?|\\\||[\w'<>|+])*+"
)
WORD_END = "\n"

# Byte-level vocabularies map non-printable bytes to characters starting at U+0100.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_UNICODE = "".join(
    chr(0x100 + _NON_PRINTABLE_BYTES.index(b) if b in _NON_PRINTABLE_BYTES else b)
    for b in range(256)
)


def resolve_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``TOKENIZER_DIR``."""
    if (folder := folder or os.environ.get("TOKENIZER_DIR")) is None:
        raise SettingsError("name the folder of the tokenizers, or set TOKENIZER_DIR")
    return Path(folder) / name


@dataclass
class Vocabulary:
    """Serializable state from ``load_vocabulary`` that tasks use to build the library tokenizer."""

    definition: Broadcast
    special_ids: dict[str, int]
    # Fast-path regex for plain text; None if normalization requires the library.
    plain_pattern: re.Pattern | None
    lower_case: bool
    # Whether pre-tokenizing word by word gives the same result as pre-tokenizing the full text.
    by_words: bool

    def pre_tokens(self, text: str) -> list[str]:
        tokens = []
        for index, part in enumerate(self._special.split(text)):
            tokens += [part] if index % 2 else self._cut(part)
        return tokens

    def word_pre_tokens(self, words: Iterable[str]) -> list[str]:
        """Return each word's pre-tokens followed by ``WORD_END``. Requires ``by_words``.

        Consecutive plain words are split in a single regex call.
        """
        text = WORD_END.join([*words, ""])
        tokens = []
        start = 0
        while fallback_match := self._unusual.search(text, start):
            word_start = text.rfind(WORD_END, 0, fallback_match.start()) + 1
            tokens += self._word_pattern.findall(self._cased(text[start:word_start]))
            start = text.index(WORD_END, word_start)
            tokens += self.pre_tokens(text[word_start:start])
        return tokens + self._word_pattern.findall(self._cased(text[start:]))

    def ids(self, pre_token: str) -> list[int]:
        if pre_token in self.special_ids:
            return [self.special_ids[pre_token]]
        return [piece.id for piece in self._pieces(pre_token)]

    def piece_count(self, pre_token: str) -> int:
        return 1 if pre_token in self.special_ids else len(self._pieces(pre_token))

    def _cased(self, plain_text: str) -> str:
        return plain_text.lower() if self.lower_case else plain_text

    def _cut(self, text: str) -> list[str]:
        if self.plain_pattern and not _NON_PLAIN_PATTERN.search(text):
            return self.plain_pattern.findall(self._cased(text))
        if self._library.normalizer is not None:
            text = self._library.normalizer.normalize_str(text)
        spans = self._library.pre_tokenizer.pre_tokenize_str(text)
        return [text[start:end] for _, (start, end) in spans]

    def _pieces(self, pre_token: str) -> list:
        if not (pre_token.isascii() and pre_token.isalpha()):
            pre_token = charmap_decode(pre_token.encode(), "strict", _BYTE_TO_UNICODE)[
                0
            ]
        return self._merge(pre_token)

    @cached_property
    def _special(self) -> re.Pattern:
        longest_first = map(re.escape, sorted(self.special_ids, key=len, reverse=True))
        return re.compile(f"({'|'.join(longest_first) or '(?!)'})")

    @cached_property
    def _unusual(self) -> re.Pattern:
        """Regex matching a non-plain character or the first character of a special token."""
        fast_path_chars = set(map(chr, _PLAIN_CODE_POINTS)) - {
            token[0] for token in self.special_ids
        }
        return re.compile(f"[^{re.escape(''.join(fast_path_chars))}]")

    @cached_property
    def _word_pattern(self) -> re.Pattern:
        return re.compile(f"{WORD_END}|{self.plain_pattern.pattern}")

    @cached_property
    def _library(self) -> Tokenizer:
        return Tokenizer.from_str(self.definition.value)

    @cached_property
    def _merge(self) -> Callable[[str], list]:
        return self._library.model.tokenize


def load_lowercase_words(path: str | os.PathLike) -> list[str]:
    """Return the lowercase words common enough to be a single token in a byte-level tokenizer."""
    with open(path, encoding="utf-8") as file:
        tokens = json.load(file)["model"]["vocab"]
    # Byte-level vocabularies encode a leading space as U+0120 (G with a dot above).
    return [token[1:] for token in tokens if re.fullmatch("Ġ[a-z]{3,}", token)]


def load_vocabulary(spark: SparkSession, path: str | os.PathLike) -> Vocabulary:
    """Read a tokenizer's JSON on the driver and broadcast it; executors do not need the file."""
    definition = Path(path).read_text(encoding="utf-8")
    config = json.loads(definition)
    split_pattern = _get_split_pattern(config["pre_tokenizer"])
    special_ids = _get_special_token_ids(config["added_tokens"])
    pattern = _compile_plain_text_pattern(split_pattern)
    normalizers = _get_stage_steps(config["normalizer"], "normalizers")
    fast_path_normalizers = [_COMPOSE, _LOWER_CASE] + (
        [] if pattern.search(" ") else [_COLLAPSE_SPACES]
    )
    use_fast_path = all(step in fast_path_normalizers for step in normalizers)
    spans_words = not _WITHIN_WORD_PATTERN.fullmatch(split_pattern) or re.search(
        r"\s", "".join(special_ids)
    )
    return Vocabulary(
        spark.sparkContext.broadcast(definition),
        special_ids,
        plain_pattern=pattern if use_fast_path else None,
        lower_case=_LOWER_CASE in normalizers,
        by_words=use_fast_path and not spans_words,
    )


def _get_stage_steps(stage: dict | None, field: str) -> list[dict]:
    return [] if stage is None else stage.get(field, [stage])


def _get_special_token_ids(added_tokens: list[dict]) -> dict[str, int]:
    flags = ("single_word", "lstrip", "rstrip", "normalized")
    if any(token[flag] for token in added_tokens for flag in flags):
        raise SettingsError("added tokens must be matched literally")
    return {token["content"]: token["id"] for token in added_tokens}


def _get_split_pattern(pre_tokenizer: dict | None) -> str:
    match _get_stage_steps(pre_tokenizer, "pretokenizers"):
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return _BYTE_LEVEL_PATTERN
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ]:
            return pattern
    raise SettingsError("the tokenizer must be byte-level and cut texts by one pattern")


def _compile_plain_text_pattern(pattern: str) -> re.Pattern:
    """Compile a pattern for plain text, expanding the Unicode property classes ``re`` lacks."""

    def expand_category(match: re.Match) -> str:
        chars = (
            c
            for c in map(chr, _PLAIN_CODE_POINTS)
            if unicodedata.category(c).startswith(match[1])
        )
        return re.escape("".join(chars))

    def expand_char_class(match: re.Match) -> str:
        expanded = re.sub(r"\\p\{(\w+)\}", expand_category, match[0])
        return expanded if match[0].startswith("[") else f"[{expanded}]"

    return re.compile(re.sub(r"\[[^\]]*\]|\\p\{\w+\}", expand_char_class, pattern))
