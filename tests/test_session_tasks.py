"""Sessionization parallelism scales with the number of views."""

import pytest

from reachmill.operators.parallel import TASK_ROWS_CONF
from reachmill.streaming.activity import build_sessions
from tests.support import rows
from tests.test_plans import largest_partition_fraction


@pytest.mark.usefixtures("small_hot_keys")
def test_session_partitions_stay_small_despite_hot_key(spark, configure):
    configure(TASK_ROWS_CONF, 100)
    views = spark.range(2_000).selectExpr(
        "IF(id < 400, -1, id div 4) AS uid",
        "TIMESTAMP_NTZ '2024-06-01' + make_dt_interval(0, 0, int(id)) AS viewed_at",
        "1L AS activity_service_type_id",
        "id % 2 AS activity_page_id",
    )
    sessions = build_sessions(views)
    expected = [(-1, 400, 2), *((uid, 4, 2) for uid in range(100, 500))]
    assert rows(sessions, "uid", "views", "distinct_pages") == expected
    assert largest_partition_fraction(sessions) < 1 / 8
