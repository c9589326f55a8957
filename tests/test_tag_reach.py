"""Distinct reader counts per tag are exact, and parallelism scales with views and tags."""

import re

import pytest

from reachmill.analytics.tags import compute_reach_by_tag
from reachmill.operators.hot_keys import HOT_KEY_ROWS_CONF
from reachmill.operators.parallel import TASK_ROWS_CONF
from tests.support import rows


@pytest.mark.usefixtures("no_broadcasts")
@pytest.mark.parametrize("hot_rows", [40, 100_000])
def test_views_are_exploded_by_tag_in_small_partitions(
    spark, configure, explain, hot_rows
):
    configure(HOT_KEY_ROWS_CONF, hot_rows)
    configure(TASK_ROWS_CONF, 100)
    item_exprs = "1L AS content_type", "id % 2 AS content_id"
    views = spark.range(1_010).selectExpr(
        *item_exprs, "id % 101 - 50 AS uid", "id AS occurred_at"
    )
    result = compute_reach_by_tag(
        views, spark.range(2).selectExpr(*item_exprs, "array(id, 7L) AS terms")
    )
    assert rows(result) == [(0, 101, 505), (1, 101, 505), (7, 101, 1_010)]
    partition_match = re.search(
        r"hashpartitioning\(block.*, (\d+)\), REP", explain(result, "simple")
    )
    assert int(partition_match[1]) > 20
