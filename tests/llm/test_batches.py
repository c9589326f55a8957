"""Tests that per-task caches stay bounded for any input."""

import pytest

from reachmill.llm.batches import BoundedCache


def test_full_cache_evicts_newer_half():
    cache_misses = []
    cache = BoundedCache(cache_misses.append, capacity=10)
    for key in [*range(11), *range(5), 10, 5]:
        assert cache[key] is None
    assert cache_misses == [*range(11), 5]


@pytest.mark.parametrize("as_argument", [str, lambda text: ("a", text, "b")])
@pytest.mark.parametrize("length", [31, 1_000, 100_000])
def test_cache_stays_bounded_for_long_texts_without_spaces(as_argument, length):
    cache = BoundedCache("".join, capacity=200)
    assert cache["common"] == "common"
    for i in range(500):
        key = as_argument(str(i).rjust(length, "x"))
        assert cache[key] == "".join(key)
        assert sum(map(len, cache.values())) <= 200 * 34
    assert "common" in cache
