"""Aggregations that can be pushed down to an event store to reduce network transfer."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class Measure(NamedTuple):
    function: Literal["COUNT", "SUM", "MIN", "MAX"]
    column: str
    distinct: bool = False

    def sql(self, alias: str) -> str:
        return f"{self.function}({'DISTINCT ' if self.distinct else ''}{self.column}) AS {alias}"


@dataclass(frozen=True)
class Summary:
    """An aggregation that filters on ``where``, groups on ``by`` and computes named ``measures``.

    The generated SQL is portable across Spark and all databases, and ``where`` must be too.
    """

    by: Sequence[str]
    measures: Mapping[str, Measure]
    where: str = "1 = 1"

    def of(self, df: DataFrame) -> DataFrame:
        """Compute the aggregation in Spark."""
        filtered_df = df.where(self.where)
        if not self.measures:
            return filtered_df.select(*self.by).distinct()
        return filtered_df.groupBy(*self.by).agg(*map(F.expr, self._measures))

    def sql(self, source_sql: str) -> str:
        """Build the aggregation query with ``source_sql`` as its subquery."""
        select_list = ", ".join([*self.by, *self._measures])
        group_by = ", ".join(self.by)
        return f"SELECT {select_list} FROM ({source_sql}) events WHERE {self.where} GROUP BY {group_by}"

    def in_two_steps(self) -> tuple[Summary, Summary]:
        """Split into a partial aggregation per store and a final one over the unioned results.

        Distinct counts are not additive, so the partial aggregation also groups by their columns.
        """
        distinct = {
            name: measure for name, measure in self.measures.items() if measure.distinct
        }
        non_distinct = {
            name: measure
            for name, measure in self.measures.items()
            if not measure.distinct
        }
        partial_keys = dict.fromkeys(
            [*self.by, *(measure.column for measure in distinct.values())]
        )
        merge_measures = {
            name: Measure(
                "SUM" if measure.function == "COUNT" else measure.function, name
            )
            for name, measure in non_distinct.items()
        }
        partial_agg = replace(self, by=list(partial_keys), measures=non_distinct)
        return partial_agg, Summary(self.by, {**self.measures, **merge_measures})

    @property
    def _measures(self) -> list[str]:
        return [measure.sql(name) for name, measure in self.measures.items()]
