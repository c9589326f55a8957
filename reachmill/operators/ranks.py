"""Pack several sort columns into one order-preserving 64-bit integer.

The minimum of a struct has no fixed-width buffer, so Spark uses sort aggregation both before and
after the shuffle. The minimum of an integer can use hash aggregation with code generation.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# All possible non-null values of a column, in ascending order.
Domain = range | Sequence[str]


@dataclass(frozen=True)
class PackedRank:
    """A mixed-radix integer with one digit per column: 0 for null, else the 1-based domain index.

    Ranks sort in the same order as the columns, compared left to right with nulls first.
    """

    domains: Mapping[str, Domain]

    @classmethod
    def of(
        cls, columns: Sequence[str], domains: Mapping[str, Domain]
    ) -> PackedRank | None:
        """Return a rank for ``columns``, or None if a domain is unknown or a long would overflow."""
        if not all(column in domains for column in columns):
            return None
        column_domains = {column: domains[column] for column in columns}
        return (
            cls(column_domains)
            if math.prod(map(_radix, column_domains.values())) < 2**63
            else None
        )

    def pack(self) -> Column:
        """Encode the columns as a rank. Out-of-domain values fail the job to avoid a wrong order."""
        rank_sql = "0L"
        for column, domain in self.domains.items():
            if isinstance(domain, range):
                in_domain = f"{column} BETWEEN {domain[0]}L AND {domain[-1]}L"
                index_sql = f"IF({in_domain}, {column} - ({domain[0]}L) + 1, NULL)"
            else:
                index_sql = (
                    f"nullif(array_position({_string_array_sql(domain)}, {column}), 0)"
                )
            error_sql = f"raise_error('{column} has a value that was not there when it was saved')"
            digit_sql = f"IF({column} IS NULL, 0, coalesce({index_sql}, {error_sql}))"
            rank_sql = f"({rank_sql}) * {_radix(domain)}L + {digit_sql}"
        return F.expr(rank_sql)

    def unpack(self, rank_col: str, dtypes: Mapping[str, str]) -> list[Column]:
        """Decode ``rank_col`` into the original columns, cast to ``dtypes``."""
        columns, divisor = [], 1
        for column, domain in reversed(list(self.domains.items())):
            index_sql = (
                f"(nullif({rank_col} DIV {divisor}L % {_radix(domain)}L, 0) - 1)"
            )
            if isinstance(domain, range):
                value_sql = f"{index_sql} + ({domain[0]}L)"
            else:
                value_sql = (
                    f"get({_string_array_sql(domain)}, CAST({index_sql} AS int))"
                )
            columns.insert(
                0, F.expr(f"CAST({value_sql} AS {dtypes[column]}) AS {column}")
            )
            divisor *= _radix(domain)
        return columns


def _radix(domain: Domain) -> int:
    return 1 + (
        domain.stop - domain.start if isinstance(domain, range) else len(domain)
    )


def _string_array_sql(values: Sequence[str]) -> str:
    """Build a SQL string array from hex literals, so values taken from the data need no escaping."""
    hex_literals = ", ".join(f"X'{value.encode().hex()}'" for value in values)
    return f"CAST(array({hex_literals}) AS array<string>)"
