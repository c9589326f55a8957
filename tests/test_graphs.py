"""Compare graph and similarity jobs with brute-force reference implementations."""

import random
from collections import Counter, defaultdict
from itertools import combinations, groupby, permutations

import pytest

from reachmill import analytics
from reachmill.analytics.attribution import compute_removal_effects
from reachmill.operators.graphs import (
    detect_communities,
    connected_components,
    page_rank,
)
from reachmill.operators.similarity import find_candidate_pairs, find_similar_sets
from reachmill.sqlspec import load_statement
from tests.support import assert_same_rows, run_query, rows, table


def brute_force_page_rank(edges, iterations):
    nodes = {node for edge in edges for node in edge[:2]}
    out_weights, in_weights = Counter(), Counter()
    for source, target, weight in edges:
        out_weights[source] += weight
        in_weights[target] += weight
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        dangling_mass = sum(
            score for node, score in scores.items() if node not in out_weights
        )
        next_scores = dict.fromkeys(nodes, (0.15 + 0.85 * dangling_mass) / len(nodes))
        for source, target, weight in edges:
            next_scores[target] += 0.85 * scores[source] * weight / out_weights[source]
        scores = next_scores
    return [(node, in_weights[node], score) for node, score in scores.items()]


def brute_force_removal_effects(messages):
    """Compute Markov removal effects from (uid, time, campaign, id, channel, clicked) tuples."""
    transitions = defaultdict(Counter)
    for _, user_messages in groupby(sorted(messages), key=lambda message: message[0]):
        state = "<start>"
        for *_, channel, clicked in user_messages:
            transitions[state][channel] += 1
            transitions[channel]["<click>"] += clicked
            state = "<start>" if clicked else channel
        transitions[state]["<lost>"] += state != "<start>"

    def click_probability(removed_channel):
        probabilities = Counter({"<click>": 1.0})
        for _ in range(1000):
            for state in transitions.keys() - {removed_channel}:
                outgoing = transitions[state]
                probabilities[state] = (
                    sum(probabilities[target] * n for target, n in outgoing.items())
                    / outgoing.total()
                )
        return probabilities["<start>"]

    return [
        (
            channel,
            touches,
            click_probability(None),
            click_probability(channel),
            1 - click_probability(channel) / click_probability(None),
        )
        for channel, touches in Counter(message[4] for message in messages).items()
    ]


def test_connected_components_with_long_shuffled_chain_and_large_group(spark):
    chain = random.Random(3).sample(range(100, 400), 300)
    members = [
        (node, f"link {n}")
        for n, pair in enumerate(zip(chain, chain[1:]))
        for node in pair
    ]
    members += [(node, "crowd") for node in range(-5, 50)] * 2 + [
        (60, "alone"),
        (61, None),
    ]
    components_df = connected_components(
        table(spark, "node bigint, tie string", members), "node", "tie"
    )
    expected = [(node, 100) for node in chain] + [(node, -5) for node in range(-5, 50)]
    assert_same_rows(components_df.collect(), expected)


@pytest.mark.parametrize("dead_ends", [[], [(3, 4, 5), (1, 5, 1)]])
def test_page_rank(spark, dead_ends):
    edges = [(1, 2, 3), (1, 3, 1), (2, 3, 2), (3, 2, 1), *dead_ends]
    ranks_df = page_rank(
        table(spark, "a bigint, b bigint, n bigint", edges), ["a"], ["b"], "n", 3
    )
    assert_same_rows(ranks_df.collect(), brute_force_page_rank(edges, 3))


def test_content_rank(spark, untidy):
    edges = [
        (row[:2], row[2:4], row[4])
        for row in run_query(untidy, load_statement("content_moves"))
    ]
    expected = [
        (*item, in_weight, score)
        for item, in_weight, score in brute_force_page_rank(edges, 20)
    ]
    assert_same_rows(analytics.content_rank(spark, untidy).collect(), expected)


def test_communities_do_not_span_disconnected_tags(spark):
    items = [[1, 2, 3], [1, 2], [2, 3, 3], [7, 8], [7, 8], [9]]
    members = [(item, tag) for item, tags in enumerate(items) for tag in tags]
    actual = rows(
        detect_communities(table(spark, "item int, tag int", members), "tag", ["item"])
    )
    assert [row[:2] for row in actual] == [(1, 3), (2, 4), (3, 3), (7, 2), (8, 2)]
    labels = [row[2] for row in actual]
    assert labels[0] == labels[1] == labels[2] != labels[3] == labels[4]


def test_tag_communities_have_high_modularity(spark, untidy):
    item_tags_sql = """
        SELECT list(DISTINCT term_id) FROM content_terms
        WHERE bridge = 'tag' AND tag_status IN (1, 2)
            AND term_id IS NOT NULL AND content_type IS NOT NULL AND content_id IS NOT NULL
        GROUP BY content_type, content_id"""
    edges = [
        pair
        for (tags,) in run_query(untidy, item_tags_sql)
        for pair in permutations(tags, 2)
    ]
    actual = analytics.tag_communities(spark, untidy).collect()
    assert {row.term_id: row.strength for row in actual} == Counter(
        tag for tag, _ in edges
    )

    community_by_tag = {row.term_id: row.community_id for row in actual}
    for row in actual:
        members = [
            tag for tag, label in community_by_tag.items() if label == row.community_id
        ]
        assert (row.community_id, row.community_size) == (min(members), len(members))
    internal_fraction = sum(
        community_by_tag[a] == community_by_tag[b] for a, b in edges
    ) / len(edges)
    expected_fraction = sum(
        (n / len(edges)) ** 2
        for n in Counter(community_by_tag[a] for a, _ in edges).values()
    )
    assert internal_fraction - expected_fraction > 0.45


@pytest.mark.parametrize("crowd", [3, 1000])
def test_similar_sets_with_duplicates_and_high_frequency_members(spark, crowd):
    rng = random.Random(5)
    sets = {
        set_id: {0, -1, -2, -3, *rng.sample(range(1, 5000), 6)} for set_id in range(200)
    }
    sets |= {200 + offset: sets[0] for offset in range(3)}
    sets |= {300: sets[0] | {6000}, 301: sets[1] | {6001}, 400: {1, 2}, 401: {1, 2}}
    sets |= {500 + n: {0, -1, -2, -3, 7000 + n} for n in range(3)}
    members = [
        (set_id, member)
        for set_id, elements in sets.items()
        for member in [*elements, min(elements)]
    ]
    expected = [
        (a, b, len(sets[a] & sets[b]), len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in combinations(sorted(sets), 2)
        if len(sets[a]) >= 5 and 2 * len(sets[a] & sets[b]) >= len(sets[a] | sets[b])
    ]
    pairs_df = find_similar_sets(
        table(spark, "s bigint, m bigint", members), "s", "m", 0.5, 5, crowd
    )
    assert_same_rows(pairs_df.collect(), expected)


@pytest.mark.parametrize("sets", [100, 2_000])
def test_candidate_pairs_exclude_sets_sharing_only_high_frequency_members(spark, sets):
    # Each set has five common members and five unique ones, except that sets 0 and 1 are identical.
    rare_member_expr = "IF(id < 10, id + 10, id)"
    members_df = spark.range(10 * sets).selectExpr(
        "id div 10", f"IF(id % 10 < 5, -(id % 10), {rare_member_expr})"
    )
    entries_df = spark.range(sets).selectExpr("7L AS bucket", "id", "10L AS size")
    pairs_df = find_candidate_pairs(
        entries_df, members_df.toDF("id", "member"), 0.5, crowd=10
    )
    assert rows(pairs_df, "small", "large") == [(0, 1)]


def test_similar_campaign_audiences(spark, untidy):
    exact = set(run_query(untidy, load_statement("audience_overlaps")))
    actual = set(rows(analytics.similar_campaign_audiences(spark, untidy)))
    similar_pairs = {pair for pair in exact if pair[3] >= 0.6}
    assert similar_pairs and actual <= exact
    assert {pair for pair in exact if pair[3] == 1} <= actual
    assert len(actual & similar_pairs) >= 0.9 * len(similar_pairs)


@pytest.mark.usefixtures("small_hot_keys")
def test_removal_effects_with_multiple_messages_per_campaign(spark):
    rng = random.Random(9)
    messages = []
    for temp_id in range(500):
        campaign = rng.randrange(60)
        uid = rng.choice([1, rng.randrange(2, 40)])
        sent_at = f"2024-06-{1 + campaign // 3:02d}"
        channel = ["sms", "email"][campaign % 2]
        messages.append(
            (uid, sent_at, campaign, temp_id, channel, int(rng.random() < 0.2))
        )
    schema = """uid bigint, sent_at timestamp_ntz, campaign_id bigint, temp_id bigint,
        channel_name string, clicked bigint, status string"""
    outcomes_df = table(spark, schema, [(*message, "Seen") for message in messages])
    assert_same_rows(
        compute_removal_effects(outcomes_df).collect(),
        brute_force_removal_effects(messages),
    )
    no_click_effects_df = compute_removal_effects(outcomes_df.where("clicked = 0"))
    assert (
        rows(no_click_effects_df, "base_probability", "removal_effect")
        == [(0.0, None)] * 2
    )


def test_channel_removal_effect(spark, folder):
    messages_sql = f"""
        SELECT uid, sent_at, campaign_id, temp_id, channel_name, clicked
        FROM ({load_statement("message_outcomes")}) WHERE uid <> 0 AND status <> 'Rejected'"""
    expected = brute_force_removal_effects(run_query(folder, messages_sql))
    assert_same_rows(
        analytics.channel_removal_effect(spark, folder).collect(), expected
    )
