"""Test that task counts in the fact table pipeline scale with the number of input rows."""

import re

import pytest

from reachmill.jobs.fact_table import totals_by_campaign
from reachmill.operators.parallel import TASK_ROWS_CONF
from reachmill.plans import clicks
from reachmill.plans.month import MonthPlan
from reachmill.settings import Settings
from reachmill.sqlspec import load_statement
from tests.support import assert_matches_sql, rows, table, write_sources

pytestmark = pytest.mark.usefixtures("no_broadcasts", "small_hot_keys")


def max_rows_per_task(df) -> int:
    pandas_df = df.selectExpr("spark_partition_id() AS task", "*").toPandas()
    return pandas_df["task"].value_counts().max()


@pytest.fixture
def owned(spark):
    schema = "transaction_id string, campaign_id bigint, listings bigint"
    return table(spark, schema, [(f"t{n}", n % 7, 1) for n in range(600)])


@pytest.fixture
def sent(tmp_path):
    """Write 600 messages with two receipts each. ID 0 has duplicates and 200 extra recipients."""
    message = {"store": "primary", "created_at": "2024-06-03"}
    receipt = {"store": "primary", "status": 2, "channel": "sms"}
    recipients = [(n % 600, n + 1) for n in range(1_200)] + [
        (0, 2_000 + n) for n in range(200)
    ]
    ids = [*range(600), *[0] * 100]
    return write_sources(
        tmp_path,
        notification_temp=[
            {**message, "id": n, "transaction_id": f"t{n}"} for n in ids
        ],
        notification_logs=[
            {**receipt, "temp_id": n, "uid": uid} for n, uid in recipients
        ],
    )


def test_message_receipt_join_limits_rows_per_task(spark, configure, sent, owned):
    configure(TASK_ROWS_CONF, 100)
    deliveries_df = MonthPlan(spark, sent, "2024-06").deliveries_of(owned)
    assert rows(deliveries_df, "temp_id", "uid") == [(n, n + 1) for n in range(600)]
    assert max_rows_per_task(deliveries_df) < 60


def test_hot_message_key_preserves_all_recipients(spark, configure, sent, owned):
    configure(TASK_ROWS_CONF, 100)
    plan = MonthPlan(spark, sent, "2024-06", Settings(receipt_per_recipient=True))
    expected = rows(plan.sources["notification_logs"], "temp_id", "uid")
    assert rows(plan.deliveries_of(owned), "temp_id", "uid") == expected


def test_message_transaction_join_scales_task_count(spark, configure, sent, owned):
    configure(TASK_ROWS_CONF, 35)
    _, materialized = MonthPlan(spark, sent, "2024-06").messages_of(owned)
    assert (
        materialized.profile.rows == 700 and len(materialized.rows.inputFiles()) >= 20
    )


def test_delivery_click_join_limits_rows_per_task(spark):
    deliveries_df = spark.range(600).selectExpr(
        "id % 50 AS campaign_id", "id AS temp_id", "id AS uid"
    )
    campaign_links_df = spark.range(100).selectExpr(
        "id % 50 AS campaign_id", "id AS shorturl_id"
    )
    visits_df = spark.range(100).selectExpr(
        "id AS short_url_id", "id AS uid", "DATE '2024-06-03' AS click_date"
    )
    link_clicks_df = clicks.build_link_clicks(
        deliveries_df, campaign_links_df, visits_df, tasks=20
    )
    assert rows(link_clicks_df.groupBy("user_clicked").count()) == [
        (0, 1_100),
        (1, 100),
    ]
    assert max_rows_per_task(link_clicks_df) < 100


@pytest.mark.parametrize("repeats", [0, 500])
def test_campaign_totals_scale_shuffle_partitions(spark, configure, explain, repeats):
    configure(TASK_ROWS_CONF, 50)
    records = [("2024-06", 1, n % 500, n % 2) for n in range(1_000)]
    records += [("2024-06", 1, 7, 1)] * repeats
    records += [("2024-05", 1, 7, 0), ("2024-06", 2, 7, 1), (None, None, None, None)]
    schema = (
        "send_month string, campaign_id bigint, temp_id bigint, user_clicked bigint"
    )
    totals_df = totals_by_campaign(table(spark, schema, records))
    assert rows(totals_df) == [
        (None, None, 1, 0, None),
        ("2024-05", 1, 1, 1, 0),
        ("2024-06", 1, 1_000 + repeats, 500, 500 + repeats),
        ("2024-06", 2, 1, 1, 1),
    ]
    partition_counts = re.findall(
        r"hashpartitioning\([^)]*temp_id#\w+, (\d+)\)", explain(totals_df)
    )
    assert max(map(int, partition_counts)) > 20


@pytest.mark.parametrize("name", ["click_fact", "best_delivery"])
def test_small_task_size_does_not_change_results(spark, configure, dense, name):
    configure(TASK_ROWS_CONF, 300)
    plan = MonthPlan(spark, dense, "2024-06")
    assert assert_matches_sql(getattr(plan, name), dense, load_statement(name))
