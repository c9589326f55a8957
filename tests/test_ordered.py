"""Compare order-dependent operators with brute force, using one hot key and many small keys."""

import random
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from reachmill.functions.times import time_bucket
from reachmill.operators import ordered
from reachmill.operators.hot_keys import (
    detect_hot_keys,
    salt,
    split_hot_keys,
    deduplicate_hot_keys,
)
from reachmill.operators.sessions import sessionize
from tests.support import assert_same_rows, at, rows, table

pytestmark = pytest.mark.usefixtures("small_hot_keys")

HALF_HOUR = timedelta(minutes=30)


def make_events(seed: int) -> list[tuple]:
    """Generate events within a microsecond of a half-hour grid to cover ties and boundary cases."""
    rng = random.Random(seed)

    def make_timestamp():
        jitter = timedelta(microseconds=rng.choice([0, 0, 0, 1, -1]))
        return at("2024-03-09") + rng.randrange(150) * HALF_HOUR + jitter

    return [
        (rng.choice([0, 0, 0, rng.randrange(1, 12)]), make_timestamp(), n)
        for n in range(400)
    ]


EVENTS = make_events(1)


@pytest.fixture
def events(spark):
    return table(spark, "key bigint, time timestamp_ntz, n bigint", EVENTS)


def test_only_high_frequency_key_is_hot(events):
    regular_df, hot_df = split_hot_keys(events, "key")
    assert rows(hot_df.select("key").distinct()) == [(0,)]
    assert_same_rows(regular_df.unionByName(hot_df).collect(), EVENTS)
    assert split_hot_keys(regular_df, "key")[1] is None


def test_only_hot_keys_are_salted(events):
    salted_df = events.select(
        "key", salt(detect_hot_keys(events, "key"), "n")
    ).distinct()
    assert rows(salted_df.where("key != 0")) == [(key, 0) for key in range(1, 12)]
    assert salted_df.where("key = 0").count() > 100


def test_hot_keys_are_deduplicated(spark):
    duplicates_df = table(spark, "key bigint", [(1,)] * 100 + [(None,)] * 2)
    assert rows(deduplicate_hot_keys(duplicates_df, "key")) == [(None,), (None,), (1,)]


def test_running_sum(events):
    result_df = ordered.running_sum(
        events, "key", "time", time_bucket("time", 4 * HALF_HOUR), "n"
    )
    expected = []
    for key, time, n in EVENTS:
        group = [(t, value) for k, t, value in EVENTS if k == key]
        sum_before = sum(v for t, v in group if t < time)
        sum_ties = sum(v for t, v in group if t == time)
        expected.append(
            (key, time, n, sum_before, sum_before + sum_ties, sum(v for _, v in group))
        )
    assert_same_rows(result_df.collect(), expected)


@pytest.mark.parametrize("own_time", [True, False])
@pytest.mark.parametrize("span", [HALF_HOUR, timedelta(days=1)])
def test_trailing_sum(events, span, own_time):
    def is_in_window(event_time, time):
        return (
            time - span < event_time <= time
            if own_time
            else time - span <= event_time < time
        )

    expected = [
        (
            key,
            time,
            n,
            sum(v for k, t, v in EVENTS if k == key and is_in_window(t, time)),
        )
        for key, time, n in EVENTS
    ]
    result_df = ordered.trailing_sum(events, "key", "time", "n", span, own_time)
    assert_same_rows(result_df.collect(), expected)


def test_previous_value(events):
    sorted_events = sorted(EVENTS)
    expected = [
        (*row, prev_row[2] if prev_row[0] == row[0] else None)
        for prev_row, row in zip([(None,), *sorted_events], sorted_events)
    ]
    result_df = ordered.with_previous_value(events, "key", ["time", "n"], F.col("n"))
    assert_same_rows(result_df.collect(), expected)


def test_find_successors_within_gap(events):
    sorted_events = sorted(EVENTS)
    expected = [
        (*row, prev_row[2])
        for prev_row, row in zip(sorted_events, sorted_events[1:])
        if prev_row[0] == row[0] and row[1] - prev_row[1] <= HALF_HOUR
    ]
    result_df = ordered.find_successors_within_gap(
        events, "key", "time", ["n"], HALF_HOUR
    )
    assert_same_rows(result_df.collect(), expected)


@pytest.mark.parametrize("forward", [False, True])
@pytest.mark.parametrize("reach", [HALF_HOUR, timedelta(hours=30)])
def test_asof_join(spark, events, reach, forward):
    probes = [(key, time) for key, time, _ in make_events(2)]
    expected = []
    for key, probe_time in probes:
        candidates = [
            (t - probe_time if forward else probe_time - t, t, n)
            for k, t, n in EVENTS
            if k == key
        ]
        matches = [event for event in candidates if timedelta() <= event[0] <= reach]
        expected.append((key, probe_time, *min(matches, default=(None,) * 3)[1:]))
    probes_df = table(spark, "key bigint, asked timestamp_ntz", probes)
    joined_df = ordered.asof_join(
        probes_df, events, "key", "asked", "time", reach, forward
    )
    assert_same_rows(joined_df.collect(), expected)


def make_burst(seed: int) -> list[tuple]:
    """Generate several events per second for one key in the minute around a time slice boundary."""
    rng = random.Random(seed)
    start = at("2024-03-09") - timedelta(seconds=30)
    return [
        (0, start + timedelta(seconds=rng.randrange(240) / 4), n) for n in range(300)
    ]


def test_successors_in_burst_are_correct_and_balanced_across_partitions(
    spark, configure
):
    configure("spark.sql.shuffle.partitions", 16)
    sorted_events = sorted(make_burst(1))
    burst_df = table(spark, "key bigint, time timestamp_ntz, n bigint", make_burst(1))
    result_df = ordered.find_successors_within_gap(
        burst_df, "key", "time", ["n"], HALF_HOUR
    )
    actual = result_df.withColumn("task", F.spark_partition_id()).collect()
    expected = [
        (*row, prev_row[2]) for prev_row, row in zip(sorted_events, sorted_events[1:])
    ]
    assert_same_rows([row[:-1] for row in actual], expected)
    assert max(Counter(row.task for row in actual).values()) < len(actual) / 4


@pytest.mark.parametrize("forward", [False, True])
def test_asof_join_in_burst_matches_across_seconds_without_events(spark, forward):
    sparse_events = make_burst(1)[:25]
    probes = [row[:2] for row in make_burst(2)]
    expected = []
    for key, probe_time in probes:
        candidates = [
            (t - probe_time if forward else probe_time - t, t, n)
            for _, t, n in sparse_events
        ]
        matches = [event for event in candidates if event[0] >= timedelta()]
        expected.append((key, probe_time, *min(matches, default=(None,) * 3)[1:]))
    probes_df = table(spark, "key bigint, asked timestamp_ntz", probes)
    events_df = table(spark, "key bigint, time timestamp_ntz, n bigint", sparse_events)
    joined_df = ordered.asof_join(
        probes_df, events_df, "key", "asked", "time", HALF_HOUR, forward
    )
    assert_same_rows(joined_df.collect(), expected)


@pytest.mark.usefixtures("no_broadcasts")
@pytest.mark.parametrize("step", [timedelta(seconds=10), timedelta(microseconds=500)])
def test_sums_and_previous_values_in_burst_are_correct_and_not_skewed(
    spark, configure, step
):
    configure("spark.sql.shuffle.partitions", 16)
    rng = random.Random(3)
    start = at("2024-03-09") + HALF_HOUR
    span = 30 * step
    times = [start + rng.randrange(200) * step for _ in range(300)]
    times += [start + offset * HALF_HOUR / 2 for offset in (-99, -1, 9, 99)]
    events = sorted((0, time, n) for n, time in enumerate(times))
    burst_df = table(spark, "key bigint, time timestamp_ntz, n bigint", events)

    def assert_correct_and_balanced(result_df, column: str, expected: list) -> None:
        actual = rows(result_df.select("time", "n", column, F.spark_partition_id()))
        assert [row[2] for row in actual] == expected
        assert max(Counter(row[3] for row in actual).values()) < len(actual) / 4

    running_sums = [sum(n for _, t, n in events if t < time) for _, time, _ in events]
    assert_correct_and_balanced(
        ordered.running_sum(burst_df, "key", "time", None, "n"),
        "sum_before",
        running_sums,
    )
    trailing_sums = [
        sum(n for _, t, n in events if time - span < t <= time) for _, time, _ in events
    ]
    assert_correct_and_balanced(
        ordered.trailing_sum(burst_df, "key", "time", "n", span),
        "in_span",
        trailing_sums,
    )
    previous_values = [None, *(n for _, _, n in events[:-1])]
    assert_correct_and_balanced(
        ordered.with_previous_value(burst_df, "key", ["time", "n"], F.col("n")),
        "previous",
        previous_values,
    )


def test_sessionize_ignores_duplicates(events):
    expected, prev_row = [], (None, None)
    for row in sorted(EVENTS):
        if prev_row[0] != row[0] or row[1] - prev_row[1] > HALF_HOUR:
            started_at = row[1]
        expected.append((*row, started_at))
        prev_row = row
    duplicated_df = events.unionByName(events)
    assert_same_rows(
        sessionize(duplicated_df, "key", "time", HALF_HOUR).collect(), expected
    )
