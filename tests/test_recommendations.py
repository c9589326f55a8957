"""Recommendations match a pure-Python reference across hot-key thresholds and ID ranges."""

import math
import random
from collections import Counter, defaultdict

import pytest

from reachmill.models.recommendations import (
    GLOBAL_COHORT,
    assign_cohorts,
    rank_cohort_items,
    recommend,
)
from reachmill.operators.hot_keys import HOT_KEY_ROWS_CONF
from reachmill.operators.parallel import TASK_ROWS_CONF
from reachmill.sources.workspace import materialize
from tests.support import assert_same_rows, rows, table


@pytest.mark.usefixtures("no_broadcasts")
@pytest.mark.parametrize("id_step, hot_rows", [(1, 400), (2**40, 100), (2**55, 400)])
def test_recommends_top_unread_items_from_user_cohorts(
    spark, configure, id_step, hot_rows
):
    configure(HOT_KEY_ROWS_CONF, hot_rows)
    rng = random.Random(1)
    items = [(1 + n % 3, n * id_step) for n in range(-150, 150)]
    read_counts = enumerate([150, 118, 119, 1, 1, *range(2, 14)])
    reads_by_user = {
        uid: {item: rng.randint(1, 90) for item in rng.sample(items, n)}
        for uid, n in read_counts
    }
    records = [
        (uid, *item, days_ago)
        for uid, reads in reads_by_user.items()
        for item, days_ago in reads.items()
    ]
    schema = "uid bigint, content_type bigint, content_id bigint, days_ago int"
    history = materialize(table(spark, schema, records).coalesce(2))
    members = materialize(assign_cohorts(history))
    cohort_rankings = materialize(rank_cohort_items(history, members))

    memberships = [
        *rows(members, "uid", "circle"),
        *((uid, GLOBAL_COHORT) for uid in reads_by_user),
    ]
    cohort_sizes = Counter(cohort for _, cohort in memberships)
    cohort_weights = defaultdict(Counter)
    for uid, cohort in memberships:
        cohort_weights[cohort].update(
            {i: math.ceil(16 * 0.5 ** (d / 30)) for i, d in reads_by_user[uid].items()}
        )
    hashed = history.selectExpr(
        "content_type", "content_id", "hash(content_type, content_id)"
    )
    tiebreakers = {row[:2]: row[2] for row in rows(hashed)}
    cohort_scores = defaultdict(Counter)
    global_scores = defaultdict(Counter)
    for uid, cohort in memberships:
        ranked = sorted(
            (-weight, tiebreakers[item], item)
            for item, weight in cohort_weights[cohort].items()
        )
        for negated_weight, _, item in ranked[: len(reads_by_user[uid]) + 10]:
            target_scores = global_scores if cohort == GLOBAL_COHORT else cohort_scores
            target_scores[uid][item] += 1 + 1_000_000 * -negated_weight // (
                cohort_sizes[cohort] + 10
            )
    expected = []
    for uid in reads_by_user:
        unread = {*cohort_scores[uid], *global_scores[uid]} - reads_by_user[uid].keys()
        scores = (
            (
                cohort_scores[uid][i]
                + global_scores[uid][i] / (global_scores[uid][i] + 1),
                i,
            )
            for i in unread
        )
        top_items = sorted(scores, key=lambda pair: (-pair[0], pair[1]))[:10]
        expected += [
            (uid, rank, *item, score) for rank, (score, item) in enumerate(top_items, 1)
        ]

    configure(TASK_ROWS_CONF, 250)
    result = recommend(members, cohort_rankings, history, 10)
    assert_same_rows(result.collect(), expected)
    assert result.rdd.getNumPartitions() >= 16
