"""Table profiling on write, and aggregations that avoid sorts and row expansion."""

import random

import pytest
from pyspark.sql import functions as F

from reachmill import MonthPlan
from reachmill.operators.bitmaps import with_new_member_counts
from reachmill.operators.profiles import ProfileSpec
from reachmill.operators.rows import first_per_key
from reachmill.sources.workspace import profiled
from tests.support import sort_rows, rows, table

RECEIPT_SCHEMA = "key bigint, standing int, uid bigint, channel string"
ORDER = ["standing", "uid", "channel"]


def test_detects_hot_keys_without_rescanning_input(spark):
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    key_expr = "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 4 = 1 THEN NULL WHEN id % 9 = 1 THEN 8 ELSE id END"
    events = spark.range(0, 900_000, numPartitions=6).selectExpr(
        f"{key_expr} AS key", "id"
    )
    profile = profiled(
        events.mapInArrow(count_rows, events.schema), ProfileSpec(["key", "id"], ["id"])
    )
    assert rows(profile.rows.where(profile.hot("key")).select("key").distinct()) == [
        (None,),
        (7,),
    ]
    assert profile.hot("id") is None and profile.span("id") == (0, 899_999, 900_000)
    assert rows_scanned.value == 900_000


def test_profiles_empty_table(spark):
    profile = profiled(table(spark, RECEIPT_SCHEMA, []), ProfileSpec(["key"], ORDER))
    assert profile.hot("key") is None
    assert first_per_key(profile.rows, "key", ORDER, profile.domains).isEmpty()


@pytest.mark.parametrize(
    "label",
    ["IF(id % 50 = 0, string(id), 'common')", "string(id % 200)", "string(X'ff')"],
)
def test_omits_string_domain_unless_all_values_are_known(spark, label):
    labels_df = spark.range(0, 50_000, numPartitions=3).selectExpr(f"{label} AS label")
    assert profiled(labels_df, ProfileSpec(domains=["label"])).domains == {}


@pytest.mark.parametrize(
    "users, sorts",
    [
        ([0, 1, -5, 10**12], False),
        ([-(2**63), 1 - 2**63], False),
        ([-(2**63), 2**63 - 1], True),
    ],
)
def test_packed_rank_selects_same_rows_as_sorting(spark, explain, users, sorts):
    rng = random.Random(1)
    channels = [None, "", "SMS", "sms", "sms ", "it's", "\\", "é", "￿", "🩺"]
    choices = [None, *range(400)], [None, -4, 0, 110], [None, *users], channels
    records = [tuple(map(rng.choice, choices)) for _ in range(3_000)]
    profile = profiled(
        table(spark, RECEIPT_SCHEMA, records).repartition(3), ProfileSpec(domains=ORDER)
    )
    result = first_per_key(profile.rows, "key", ORDER, profile.domains)
    expected = {record[0]: record for record in reversed(sort_rows(records))}
    assert (
        rows(result) == sort_rows(expected.values())
        and result.dtypes == profile.rows.dtypes
    )
    assert ("Sort" in explain(result)) == sorts


@pytest.mark.parametrize("record", [(1, 0, 2, "sms"), (1, 0, 1, "fax")])
def test_out_of_domain_value_raises(spark, record):
    domains = {"standing": range(1), "uid": range(2), "channel": ["sms"]}
    with pytest.raises(Exception, match="was not there when it was saved"):
        first_per_key(
            table(spark, RECEIPT_SCHEMA, [record]), "key", ORDER, domains
        ).collect()


@pytest.mark.usefixtures("small_hot_keys")
def test_receipts_are_ranked_without_a_sort(spark, untidy, explain):
    plan = MonthPlan(spark, untidy, "2024-06")
    assert "Sort" not in explain(plan.deliveries_of(plan.owned_transactions))


def test_bitmap_counts_match_count_distinct(spark):
    rng = random.Random(2)
    members = [None, -(2**63), 2**63 - 1, *range(-130, 130)]
    choices = [None, "a", "b", "c"], range(5), members, range(9)
    records = [tuple(map(rng.choice, choices)) for _ in range(900)] + [
        ("d", 1, None, 1)
    ]
    df = table(spark, "key string, part bigint, member bigint, n bigint", records)
    other_aggs = F.count_distinct("part"), F.sum("n")
    grouped = with_new_member_counts(df, ["key"], "part", "member", ["n"]).groupBy(
        "key"
    )
    expected = df.groupBy("key").agg(F.count_distinct("member"), *other_aggs)
    assert rows(grouped.agg(F.sum("new_members"), *other_aggs)) == rows(expected)


@pytest.mark.parametrize("name", ["age_report", "template_report"])
def test_reports_count_distinct_without_expanding_rows(spark, sample, explain, name):
    plan = explain(getattr(MonthPlan(spark, sample, "2024-06"), name))
    assert "bit_or" in plan and "Expand" not in plan and "Generate" not in plan
