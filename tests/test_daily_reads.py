"""Test the daily read counts used to train the forecast model."""

import pytest

from reachmill import Sources
from reachmill.models.forecast import count_daily_reads
from reachmill.sqlspec import load_statement
from tests.support import sort_rows, run_query, rows


@pytest.mark.usefixtures("no_broadcasts", "small_hot_keys")
def test_counts_daily_reads_without_grouping_by_user(spark, untidy, explain):
    sql = f"""
        SELECT speciality, content_type, occurred_at::DATE, count(*)
        FROM ({load_statement("item_reads")}) JOIN ({load_statement("audience")}) USING (uid)
        WHERE speciality IS NOT NULL AND occurred_at IS NOT NULL GROUP BY ALL"""
    daily_reads_df = count_daily_reads(Sources(spark, untidy))
    assert rows(daily_reads_df) == sort_rows(run_query(untidy, sql)) != []
    aggregate_nodes = [
        node
        for node in explain(daily_reads_df, "simple").splitlines()
        if "Aggregate" in node
    ]
    assert aggregate_nodes and not any("uid" in node for node in aggregate_nodes)
