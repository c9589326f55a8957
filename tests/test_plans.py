"""Test the physical plan properties that determine how jobs perform on a cluster."""

from threading import Barrier

import pytest
from pyspark.sql import functions as F

from reachmill import MonthPlan, Sources, analytics, jobs
from reachmill.operators.hot_keys import detect_hot_keys
from reachmill.operators.joins import join_skewed
from reachmill.operators.parallel import TASK_ROWS_CONF, run_concurrently
from reachmill.plans import clicks, links
from reachmill.sources.workspace import profiled
from tests.support import rows, write_sources
from tests.test_monthly_rules import campaign, make_message


def largest_partition_fraction(df) -> float:
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("name", ["click_fact", "message_outcomes", "content_catalog"])
@pytest.mark.usefixtures("no_broadcasts")
def test_pipeline_stays_in_jvm_and_broadcasts_only_bloom_filters(
    spark, sample, explain, name
):
    plan = explain(getattr(MonthPlan(spark, sample, "2024-06"), name), "simple")
    for forbidden in ("Python", "Cartesian", "SinglePartition", "Window"):
        assert forbidden not in plan
    broadcast_joins = [
        node for node in plan.splitlines() if "Broadcast" in node and "Join" in node
    ]
    assert all("_block" in node for node in broadcast_joins)


def test_scans_use_predicate_pushdown_and_column_pruning(spark, sample, explain):
    campaign_plan = explain(MonthPlan(spark, sample, "2024-06").campaign_base)
    assert "GreaterThanOrEqual(final_datetime,2024-01-01T00:00)" in campaign_plan
    assert "hashpartitioning" not in campaign_plan
    reach_plan = explain(jobs.content_reach(spark, sample))
    assert (
        "In(activity_service_type_id" in reach_plan
        and "Not(EqualTo(user_data_id,0))" in reach_plan
    )
    assert "occurred_at" not in reach_plan and "body" not in reach_plan


def test_unrelated_history_is_filtered_at_scan(spark, sample, explain, tmp_path):
    sources = Sources(spark, sample)
    age_col = F.explode(F.sequence(F.lit(0), F.lit(10)))
    logs_df = sources["notification_logs"].withColumn("age", age_col)
    history_df = logs_df.withColumn("temp_id", F.expr("temp_id - age * 1000000000L"))
    history_df.write.parquet(f"{tmp_path}/all")
    history_sources = sources.replacing(
        notification_logs=spark.read.parquet(f"{tmp_path}/all")
    )

    def count_receipts(plan: MonthPlan) -> int:
        owned = plan.owned_by(plan.month_campaigns)
        receipts_df = plan.receipts_of(plan.messages_of(owned)[1])
        assert "GreaterThanOrEqual(temp_id," in explain(receipts_df)
        return receipts_df.count()

    expected_count = count_receipts(MonthPlan(spark, sources, "2024-06"))
    assert (
        count_receipts(MonthPlan(spark, history_sources, "2024-06")) == expected_count
    )
    assert 0 < expected_count < sources["notification_logs"].count() / 2


@pytest.mark.usefixtures("small_hot_keys")
def test_largest_campaigns_are_salted_when_many_are_hot(spark, tmp_path):
    large_campaign = campaign(0, final_request_id=str([0] * 1_000))
    small_campaigns = [campaign(n, final_request_id="[0]") for n in range(1, 1_200)]
    messages = [make_message(n, "0" if n < 50 else "t9999") for n in range(500)]
    write_sources(
        tmp_path,
        campaigns=[large_campaign, *small_campaigns, campaign(9999)],
        notification_temp=messages,
    )
    plan = MonthPlan(spark, tmp_path, "2024-06")
    assert {(0,), (9999,)} <= set(
        rows(plan.window.where(plan.hot_campaigns), "campaign_id")
    )


@pytest.mark.usefixtures("small_hot_keys")
def test_unknown_recipients_and_shared_utm_source_do_not_skew_partitions(
    spark, sample, configure
):
    configure("spark.sql.shuffle.partitions", 16)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    plan = MonthPlan(spark, sample, "2024-06")
    shared_source = F.expr("left(campaign_utmsource, 0)")
    input_dfs = plan.campaign_base, plan.real_links
    join_inputs = (
        profiled(
            df.withColumn(links.UTM_SOURCE_COLUMN, shared_source),
            links.UTM_SOURCE_PROFILE_SPEC,
        )
        for df in input_dfs
    )
    assert largest_partition_fraction(links.join_campaign_links(*join_inputs)) < 1 / 6

    skewed_uid_expr = "id div 3900 * id AS uid"
    sent_df = spark.range(4_000).selectExpr(
        "id % 1 AS campaign_id", "id AS temp_id", skewed_uid_expr
    )
    links_df = spark.range(2).selectExpr("id % 1 AS campaign_id", "id AS shorturl_id")
    hot_keys = detect_hot_keys(sent_df, "campaign_id"), detect_hot_keys(sent_df, "uid")
    assert (
        largest_partition_fraction(
            clicks.build_link_clicks(sent_df, links_df, plan.last_clicks, *hot_keys)
        )
        < 1 / 6
    )


def test_click_fact_uses_multiple_partitions_for_small_inputs(spark, sample, configure):
    configure("spark.sql.adaptive.enabled", True)
    configure("spark.sql.shuffle.partitions", 8)
    assert (
        largest_partition_fraction(MonthPlan(spark, sample, "2024-06").click_fact)
        < 1 / 4
    )


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_click_fact_task_count_scales_with_row_count(
    spark, tmp_path, configure, broadcast_limit
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    configure(TASK_ROWS_CONF, 400)
    plan = MonthPlan(spark, write_sources(tmp_path), "2024-06")
    ids_df = spark.range(200).selectExpr("id % 50 AS campaign_id", "id AS shorturl_id")
    links_df = ids_df.unionByName(
        plan.campaign_links.limit(0), allowMissingColumns=True
    )
    string_exprs = (f"'' AS {name}" for name in ("status", "channel", "transaction_id"))
    sent_df = spark.range(500).selectExpr(
        "id % 50 AS campaign_id",
        "id AS temp_id",
        "id AS uid",
        "1L AS listings",
        *string_exprs,
    )
    num_tasks = clicks.estimate_fact_tasks(links_df, sent_df)
    fact_df = clicks.click_fact(
        links_df, sent_df, plan.last_clicks.limit(0), tasks=num_tasks
    )
    assert fact_df.count() == 2_000 and largest_partition_fraction(fact_df) < 1 / 8


def test_independent_steps_run_concurrently_and_finish_before_error_is_raised(spark):
    barrier, completed = Barrier(2, timeout=30), []

    def count_rows(size: int) -> int:
        barrier.wait()
        return spark.range(size).count()

    assert run_concurrently(spark, lambda: count_rows(3), lambda: count_rows(5)) == [
        3,
        5,
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: completed.append(spark.range(2).count())
        )
    assert completed == [2]


def test_top_n_limit_is_applied_before_shuffle(spark, sample, explain):
    plan = explain(analytics.top_content_by_speciality(spark, sample))
    assert "row_number(), 10, Partial" in plan


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_aqe_splits_skewed_join_between_aggregations(spark, configure, explain, how):
    configure("spark.sql.adaptive.enabled", True)
    configure("spark.sql.shuffle.partitions", 32)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "32k")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "32k")
    large_df = spark.range(0, 90_000, numPartitions=4).selectExpr(
        "IF(id % 3 = 0, 0, id % 1000) AS key", "xxhash64(id) AS payload"
    )
    small_df = large_df.where("key < 900").groupBy("key").count()

    def run_aggregation(joined_df):
        totals_df = joined_df.groupBy("key").agg(F.max("payload"), F.count("*"))
        return sorted(totals_df.collect()), "skew=true" in explain(totals_df)

    baseline_rows, baseline_uses_skew_join = run_aggregation(
        large_df.join(small_df, "key", how)
    )
    assert run_aggregation(join_skewed(large_df, small_df, "key", how)) == (
        baseline_rows,
        True,
    )
    assert not baseline_uses_skew_join


@pytest.mark.usefixtures("small_hot_keys")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_balances_partitions_and_matches_unsalted_join(
    spark, configure, how
):
    configure("spark.sql.shuffle.partitions", 16)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    key_expr = "CASE id % 4 WHEN 0 THEN 0 WHEN 1 THEN NULL ELSE id % 1000 END AS key"
    large_df = spark.range(8000).selectExpr(key_expr, "id")
    small_df = spark.range(1000).selectExpr("id div 2 AS key", "id AS partner")
    salted_df = join_skewed(
        large_df, small_df, "key", how, detect_hot_keys(large_df, "key"), by="id"
    )
    assert rows(salted_df) == rows(large_df.join(small_df, "key", how))
    sizes = [
        size for _, size in salted_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(sizes) < sum(sizes) / 8


@pytest.mark.usefixtures("small_hot_keys")
def test_salted_join_distributes_duplicate_rows_across_partitions(spark, configure):
    configure("spark.sql.shuffle.partitions", 16)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    large_df = spark.range(0, 3200, numPartitions=32).selectExpr("id div 3200 AS key")
    salted_df = join_skewed(
        large_df,
        spark.range(5).toDF("key"),
        "key",
        hot=detect_hot_keys(large_df, "key"),
    )
    sizes = [
        size for _, size in salted_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(sizes) == 3200 and max(sizes) < 800


@pytest.mark.usefixtures("small_hot_keys")
def test_salted_join_preserves_rows_with_mismatched_key_types(spark):
    large_df = spark.range(1000).selectExpr("id % 2 AS key", "id")
    small_df = spark.range(2).selectExpr("CAST(id AS int) AS key")
    assert (
        join_skewed(
            large_df, small_df, "key", hot=detect_hot_keys(large_df, "key")
        ).count()
        == 1000
    )
