"""Column expressions for string cleaning and numeric parsing."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from reachmill.functions import ColumnOrName, as_column

# Placeholder shown in reports when a lookup has no match.
NOT_FOUND = "not found"

# All Unicode whitespace characters; the highest code point is U+3000 (ideographic space).
WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))


def strip_whitespace(text: ColumnOrName) -> Column:
    """Strip leading and trailing Unicode whitespace; plain ``trim`` only removes spaces."""
    return F.btrim(text, F.lit(WHITESPACE))


def remove_suffix(text: ColumnOrName, suffix: str) -> Column:
    """Remove one occurrence of ``suffix`` from the end of the string."""
    return F.regexp_replace(text, re.escape(suffix) + r"\z", "")


def or_default(value: ColumnOrName, default: str | int | float) -> Column:
    return F.coalesce(value, F.lit(default))


def try_parse_long(text: ColumnOrName) -> Column:
    """Parse an integer string such as ``12`` or ``12.0`` as a bigint; return null if invalid."""
    digits = F.regexp_extract(as_column(text), r"^\s*([+-]?[0-9]+)(?:\.0*)?\s*\z", 1)
    return digits.try_cast("bigint")
