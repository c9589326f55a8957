import random

import pytest
from hypothesis import given
from hypothesis import strategies as st
from xxhash import xxh64_intdigest

from reachmill.llm import queries
from reachmill.llm.simhash import (
    BKTree,
    drop_near_duplicates,
    find_near_duplicates,
    find_near_duplicate_edges,
    compute_shard_masks,
)
from reachmill.operators.graphs import connected_components_from_edges
from reachmill.operators.rows import create_small_dataframe
from tests.llm.corpora import column
from tests.support import sort_rows, rows

ALL_BITS = 2**64 - 1


def reference_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = (
        [words[i : i + 4] for i in range(max(len(words) - 3, 1))] if words else []
    )
    hashes = [f"{xxh64_intdigest(b' '.join(shingle), 42):064b}" for shingle in shingles]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(bits)] for bits in zip(*hashes)), 2
    )


def connected_components(fingerprints, radius: int) -> dict[int, set[int]]:
    components = {fp: {fp} for fp in fingerprints}
    for left in components:
        for right in components:
            if (
                (left ^ right) & ALL_BITS
            ).bit_count() <= radius and right not in components[left]:
                merged = components[left] | components[right]
                components.update(dict.fromkeys(merged, merged))
    return components


def brute_force_clusters(records):
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in records]
    components = connected_components((fp for _, fp in fingerprints), 4)
    for doc_id, fp in fingerprints:
        member_ids = (
            other_id
            for other_id, other_fp in fingerprints
            if other_fp in components[fp] and other_id is not None
        )
        yield doc_id, fp, min(member_ids, default=None)


def test_components_match_brute_force(docs, records):
    actual = (
        (doc_id, fp & ALL_BITS, min_doc_id)
        for doc_id, fp, min_doc_id in find_near_duplicates(docs).collect()
    )
    assert sort_rows(actual) == sort_rows(brute_force_clusters(records))


def test_deduplication_keeps_one_full_row_per_component(docs, records):
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert rows(deduplicated_df, "doc_id") == sort_rows(
        {(min_doc_id,) for _, _, min_doc_id in brute_force_clusters(records)}
    )


@pytest.mark.parametrize(
    ("radius", "broadcast_nodes", "crowd"),
    [(4, 0, None), (4, 10**6, None), (4, 10**6, 50), (4, 0, 0), (3, 0, 0)],
    ids=["shuffled trees", "broadcast trees", "both ways", "midpoints", "odd radius"],
)
def test_edges_preserve_connectivity_for_chains_and_skewed_shards(
    spark, radius, broadcast_nodes, crowd
):
    rng, fingerprints = random.Random(1), [0]

    def flip_random_bits(fp: int, num_bits: int) -> int:
        return fp ^ sum(
            rng.sample([-(2**63), *(2**bit for bit in range(63))], num_bits)
        )

    for step in range(60):
        fingerprints.append(
            flip_random_bits(fingerprints[-1], 5 if step % 20 == 19 else 4)
        )
    fingerprints = set(fingerprints) | {
        flip_random_bits(-1, rng.randint(1, 5)) for _ in range(500)
    }
    fingerprints_df = create_small_dataframe(
        spark, zip(fingerprints), "fingerprint long"
    )
    edges_df = find_near_duplicate_edges(
        fingerprints_df,
        radius,
        tree_size=16,
        broadcast_nodes=broadcast_nodes,
        crowd=crowd,
    )
    components = connected_components(fingerprints, radius)
    expected = [
        (fp, min(component))
        for fp, component in components.items()
        if len(component) > 1
    ]
    assert rows(connected_components_from_edges(edges_df)) == sorted(expected)


@pytest.mark.parametrize("broadcast_nodes", [0, 10**6])
def test_dense_cluster_is_searched_in_parallel(spark, broadcast_nodes):
    cluster_df = spark.range(0, 4_000, numPartitions=1).selectExpr(
        "shiftleft(id, 20) AS fingerprint"
    )
    edges_df = find_near_duplicate_edges(
        cluster_df, radius=1, broadcast_nodes=broadcast_nodes
    )
    num_partitions = edges_df.selectExpr("spark_partition_id()").distinct().count()
    assert num_partitions >= min(spark.sparkContext.defaultParallelism, 8)


@given(
    st.lists(st.integers(-300, 300), min_size=1, unique=True), st.integers(-300, 300)
)
def test_bk_tree_search_matches_linear_scan(values, probe):
    tree = BKTree.of(values)
    matches = BKTree(tree.nodes, tree.parents).within(probe, 2)
    assert sorted(matches) == sorted(
        v for v in values if ((v ^ probe) & ALL_BITS).bit_count() <= 2
    )


@given(
    st.sets(st.integers(0, 63), max_size=4), st.sampled_from([0, 10**7, 10**9, 10**12])
)
def test_near_duplicates_share_a_shard_at_any_corpus_size(flipped_bits, corpus_size):
    assert any(
        sum(2**bit for bit in flipped_bits) & mask == 0
        for mask in compute_shard_masks(corpus_size, 4)
    )


def test_job_matches_brute_force(spark, sample):
    expected = brute_force_clusters(column(sample, "documents", "text").items())
    actual = rows(queries.near_copy_components(spark, sample))
    assert actual == sort_rows(
        (doc_id, f"{fp:016x}", min_doc_id) for doc_id, fp, min_doc_id in expected
    )
