"""Strict parsing of JSON arrays of IDs.

This module works around two limitations of ``from_json``. It ignores text after the first value,
so the input is wrapped as ``[<text>,"end"]`` and is valid only if the sentinel is the second
element. It also converts every element to a string, so JSON strings are first prefixed with ``s``.
The prefix distinguishes ``"true"`` from ``true`` and prevents collisions with the sentinel.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from reachmill.functions import ColumnOrName, as_column

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_JSON_STRING_PATTERN = r'(?s)"((?:[^"\\]++|\\.)*+)"'


def is_json_value(text: ColumnOrName) -> Column:
    """Check whether the text is exactly one JSON value, ignoring line feeds."""
    return _is_single_value(_parse_with_sentinel(text))


def parse_id_list(text: ColumnOrName) -> Column:
    """Parse a JSON array of IDs into an array of strings, preserving order and duplicates.

    Only string and integer elements are kept. A non-array value is treated as a one-element array.
    Null or empty input yields an empty array; any other invalid JSON is treated as a single ID.
    """
    text = as_column(text)

    def extract_ids(wrapped: Column) -> Column:
        value = F.get(wrapped, 0)
        elements = F.when(value.startswith("["), _parse_json_array(value)).otherwise(
            F.array(value)
        )
        id_elements = F.filter(
            elements, lambda element: element.rlike(r"^(s|-?[0-9]+\z)")
        )
        ids = F.transform(
            id_elements, lambda element: F.regexp_replace(element, "^s", "")
        )
        return F.when(_is_single_value(wrapped), ids).otherwise(F.array(text))

    # Bind the parsed value with ``transform`` so the JSON is parsed once, not at every reference.
    parsed = F.flatten(F.transform(F.array(_parse_with_sentinel(text)), extract_ids))
    return F.when(text != "", parsed).otherwise(F.array())


def _parse_with_sentinel(text: ColumnOrName) -> Column:
    prefixed = F.regexp_replace(
        F.replace(text, F.lit("\n")), _JSON_STRING_PATTERN, '"s$1"'
    )
    return _parse_json_array(F.concat(F.lit("["), prefixed, F.lit(',"end"]')))


def _is_single_value(wrapped: Column) -> Column:
    return F.get(wrapped, 1).eqNullSafe("end")


def _parse_json_array(json_array: Column) -> Column:
    return F.from_json(json_array, "array<string>", _STRICT_JSON_OPTIONS)
