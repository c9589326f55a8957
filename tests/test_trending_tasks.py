"""Parallelism of the seven-day sliding window aggregation scales with the number of daily rows."""

import re

from reachmill.operators.parallel import TASK_ROWS_CONF
from reachmill.streaming.activity import rank_items_per_window
from tests.support import rows


def test_window_aggregation_is_partitioned_by_item(spark, configure, explain):
    configure(TASK_ROWS_CONF, 100)
    daily_counts = spark.range(1_000).selectExpr(
        "DATE '2024-06-05' AS day",
        "1L AS content_type",
        "id AS content_id",
        "id AS views",
    )
    top_items = rank_items_per_window(daily_counts, 2)
    assert (
        rows(top_items, "place", "content_id", "views")
        == [(1, 999, 999)] * 7 + [(2, 998, 998)] * 7
    )
    partition_match = re.search(
        r"hashpartitioning\(.*content_id.*, (\d+)\), REP", explain(top_items, "simple")
    )
    assert int(partition_match[1]) >= 20
