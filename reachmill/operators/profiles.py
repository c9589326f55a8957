"""Collect table statistics during a write, so later steps need no extra scan.

Each task updates a few Misra-Gries sketches, which Spark merges as tasks finish. The statistics
are only used to choose between equivalent plans.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from reachmill.operators.hot_keys import Hot, hot_keys_from_counts
from reachmill.operators.key_ranges import KeyRange
from reachmill.operators.ranks import Domain

# A sketch of this size takes 6 KB and always finds keys with at least 2% of the rows. Adaptive
# query execution handles join skew from smaller keys.
_SKETCH_SIZE = 384
# On overflow, a sketch decrements at least half of its counters. So if fewer values than that
# account for every row, it never overflowed and they are the complete set of distinct values.
_MAX_REPORTED_ITEMS = 128


class ProfileSpec(NamedTuple):
    """Columns to profile: ``keys`` for frequent values, ``domains`` for min/max or distinct values."""

    keys: Sequence[str] = ()
    domains: Sequence[str] = ()


@dataclass(frozen=True)
class Profile:
    """JSON-serializable column statistics collected during a write.

    Attributes:
        rows: the row count.
        frequent: the hash and estimated row count of each frequent value.
        spans: the minimum and maximum of each integer column.
        labels: the sorted distinct values of each low-cardinality string column.
    """

    rows: int = 0
    frequent: dict[str, list[list[int]]] = field(default_factory=dict)
    spans: dict[str, list[int]] = field(default_factory=dict)
    labels: dict[str, list[str]] = field(default_factory=dict)


class ProfiledTable(NamedTuple):
    """A materialized table and its profile."""

    rows: DataFrame
    profile: Profile

    def sizes(self, key: str) -> dict[int, int]:
        return dict(self.profile.frequent.get(key, ()))

    def hot(self, key: str) -> Hot:
        return hot_keys_from_counts(self.rows.sparkSession, self.sizes(key), key)

    def span(self, key: str) -> KeyRange | None:
        bounds = self.profile.spans.get(key)
        return None if bounds is None else KeyRange(*bounds, self.profile.rows)

    @property
    def domains(self) -> dict[str, Domain]:
        ranges = {
            name: range(low, high + 1)
            for name, (low, high) in self.profile.spans.items()
        }
        return ranges | self.profile.labels


def observe_profile(
    df: DataFrame, spec: ProfileSpec
) -> tuple[DataFrame, Callable[[], Profile]]:
    """Return the DataFrame to write and a function that returns its profile after the write."""
    if not (spec.keys or spec.domains):
        return df, Profile
    dtypes = dict(df.dtypes)
    string_cols = [name for name in spec.domains if dtypes[name] == "string"]
    integer_cols = [name for name in spec.domains if name not in string_cols]
    sketch_args = f"{_MAX_REPORTED_ITEMS}, {_SKETCH_SIZE}"
    metric_exprs = [
        "count(*) AS rows",
        *(
            f"approx_top_k(xxhash64({name}), {sketch_args}) AS frequent_{name}"
            for name in spec.keys
        ),
        *(
            f"approx_top_k({name}, {sketch_args}) AS labels_{name}"
            for name in string_cols
        ),
        *(
            f"array(nvl(min({name}), 0), nvl(max({name}), 0)) AS span_{name}"
            for name in integer_cols
        ),
    ]
    observation = Observation()

    def get_profile() -> Profile:
        metrics = observation.get
        labels = {
            name: _extract_complete_domain(
                dict(metrics[f"labels_{name}"]), metrics["rows"]
            )
            for name in string_cols
        }
        return Profile(
            metrics["rows"],
            {name: list(map(list, metrics[f"frequent_{name}"])) for name in spec.keys},
            {name: metrics[f"span_{name}"] for name in integer_cols},
            {name: values for name, values in labels.items() if values is not None},
        )

    return df.observe(observation, *map(F.expr, metric_exprs)), get_profile


def _extract_complete_domain(
    counts: dict[str | None, int], num_rows: int
) -> list[str] | None:
    """Return the sorted non-null values if the sketch captured all of them, otherwise None.

    Invalid UTF-8 is altered when decoded, so a replacement character also yields None.
    """
    labels = sorted(counts.keys() - {None})
    is_valid_utf8 = not any("\N{REPLACEMENT CHARACTER}" in label for label in labels)
    return labels if is_valid_utf8 and sum(counts.values()) == num_rows else None
