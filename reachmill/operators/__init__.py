"""Domain-agnostic DataFrame operators designed to handle heavily skewed keys."""

from collections.abc import Sequence

ColumnNames = str | Sequence[str]


def as_column_names(names: ColumnNames) -> list[str]:
    return [names] if isinstance(names, str) else list(names)
