"""Near-duplicate detection using SimHash fingerprints and BK-trees (Burkhard and Keller, 1973).

Distinct fingerprints are split into blocks of bits. Two that differ in at most ``radius`` bits
differ in at most ``radius`` blocks, so they share a shard keyed by some combination of the other
blocks (Manku et al., 2007). Each shard is indexed by BK-trees of bounded size, with children keyed
by their Hamming distance to the parent. A search uses the triangle inequality to prune subtrees
that cannot contain a match within the radius.

Very large near-duplicate clusters produce dense shards, where pruning is ineffective. Their
fingerprints are linked through shared midpoints instead. Results are exact at any cluster size.
"""

from collections.abc import Iterator
from itertools import combinations, repeat
from math import comb

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from reachmill.errors import SettingsError
from reachmill.llm.batches import Batches, Columns, map_batches, map_texts
from reachmill.llm.corpus import identity, filter_and_deduplicate, text_or_empty
from reachmill.operators.graphs import connected_components_from_edges
from reachmill.operators.hot_keys import detect_hot_keys
from reachmill.operators.joins import join_skewed
from reachmill.operators.parallel import spread
from reachmill.sources.workspace import materialize

_SEED = 42
_ALL_BITS = (1 << 64) - 1
# The block count grows until shards are this small on average or the mask limit is reached.
_TYPICAL_SHARD_SIZE = 64
_MAX_CUTS = 128
# Broadcast the trees up to this many total nodes (12 bytes each). Above this threshold, each
# tree is sent only to the tasks that search it.
_MAX_BROADCAST_NODES = 250_000
# A shard is dense if its size exceeds this multiple of the number of midpoints per fingerprint.
_DENSITY_PER_MIDPOINT = 16
_MIDPOINT_ROWS_PER_TASK = 2_000


def fingerprint(text: str, shingle_words: int) -> int:
    """Compute the SimHash: the bits set in more than half of the word shingles' XXH64 hashes.

    Words are split on ASCII whitespace, with A to Z lowercased. Text shorter than a shingle forms
    one shingle, and text with no words gives 0. The result is signed to match Spark's integers.
    """
    words = text.encode().lower().split()
    shingles = zip(*(words[start:] for start in range(min(shingle_words, len(words)))))
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), "<u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view("<i8")[0])


class BKTree:
    """A BK-tree of distinct fingerprints using Hamming distance. The first node is the root.

    A tree is stored as its nodes and the index of each node's parent.
    """

    def __init__(self, nodes: list[int], parents: list[int]):
        self.nodes, self.parents = nodes, parents
        self._children: list[dict[int, int]] = [{} for _ in nodes]
        for child, parent in enumerate(parents[1:], 1):
            self._children[parent][
                _hamming_distance(nodes[child], nodes[parent])
            ] = child

    @classmethod
    def of(cls, nodes: list[int]) -> "BKTree":
        tree = cls(nodes, [-1])
        for index, value in enumerate(nodes[1:], 1):
            parent = child = 0
            while child != index:
                parent = child
                child = tree._children[parent].setdefault(
                    _hamming_distance(value, nodes[parent]), index
                )
            tree.parents.append(parent)
        return tree

    def within(self, probe: int, radius: int) -> Iterator[int]:
        stack = [0]
        while stack:
            node = stack.pop()
            distance = _hamming_distance(probe, self.nodes[node])
            if distance <= radius:
                yield self.nodes[node]
            for edge_distance, child in self._children[node].items():
                if -radius <= edge_distance - distance <= radius:
                    stack.append(child)


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, radius: int = 4, tree_size: int = 256
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row.

    The component id is the smallest id reachable through fingerprints at most ``radius`` bits
    apart. Duplicate rows are preserved. Rows with a null id are linked like any other, but a
    component's id is null only if all its rows have null ids. Empty input gives an empty result.
    """
    rows = _assign_components(docs, shingle_words, radius, tree_size)
    return rows.selectExpr(
        "identity.doc_id", "fingerprint", "first.doc_id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, radius: int = 4, tree_size: int = 256
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each component, with all its columns."""
    rows = _assign_components(docs, shingle_words, radius, tree_size)
    return filter_and_deduplicate(
        docs, rows.selectExpr("identity", "identity = first AS stays")
    )


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    radius: int,
    tree_size: int = 256,
    broadcast_nodes: int = _MAX_BROADCAST_NODES,
    crowd: int | None = None,
) -> DataFrame:
    """Return edges (``high``, ``low``) that transitively connect all pairs within the radius.

    ``fingerprints`` must be materialized and have distinct values in its ``fingerprint`` column.
    Tasks reduce their matches to star graphs, so a dense cluster never emits all of its pairs.

    Shards with more than ``crowd`` fingerprints (by default about 33,000 at radius 4) are linked
    through midpoints. This bounds the work per fingerprint without changing the components.
    """
    trees = materialize(_build_shard_trees(fingerprints, radius, tree_size))
    if crowd is None:
        crowd = _DENSITY_PER_MIDPOINT * sum(
            comb(64, n) for n in range(_half_radius(radius) + 1)
        )
    sparse_trees, dense_trees = (
        trees.where(f"shard_size {op} {crowd}") for op in ("<=", ">")
    )
    num_nodes, max_shard_size = trees.selectExpr(
        "sum(size(nodes))", "max(shard_size)"
    ).first()
    edges = _find_tree_edges(
        sparse_trees, radius, broadcast=(num_nodes or 0) <= broadcast_nodes
    )
    if (max_shard_size or 0) <= crowd:
        return edges
    dense_fingerprints = dense_trees.selectExpr(
        "explode(nodes) AS fingerprint"
    ).distinct()
    return edges.unionByName(
        _find_midpoint_edges(materialize(dense_fingerprints), radius)
    )


def compute_shard_masks(num_fingerprints: int, radius: int) -> list[int]:
    """Return bit masks such that fingerprints within the radius match under at least one mask."""
    if not 0 <= radius < 64:
        raise SettingsError("the radius must be from 0 to 63 bits")
    num_blocks = radius + 1
    while (
        num_fingerprints >> (64 * (num_blocks - radius) // num_blocks)
        > _TYPICAL_SHARD_SIZE
        and comb(num_blocks + 1, radius) <= _MAX_CUTS
    ):
        num_blocks += 1
    block_masks = [
        sum(1 << bit for bit in range(block, 64, num_blocks))
        for block in range(num_blocks)
    ]
    unsigned_masks = [
        sum(subset) for subset in combinations(block_masks, num_blocks - radius)
    ]
    return np.array(unsigned_masks, np.uint64).view(np.int64).tolist()


def _assign_components(
    docs: DataFrame, shingle_words: int, radius: int, tree_size: int
) -> DataFrame:
    """Return each row's ``identity``, ``fingerprint`` and component representative (``first``)."""

    def compute_fingerprints(texts: list[str]) -> Columns:
        return [[fingerprint(text, shingle_words) for text in texts]]

    texts = docs.select(identity(), text_or_empty())
    rows = materialize(map_texts(texts, compute_fingerprints, "fingerprint long"))
    min_identity = F.expr(
        "min(struct(identity.doc_id IS NULL, identity)).identity AS identity"
    )
    distinct = materialize(rows.groupBy("fingerprint").agg(min_identity))
    components = connected_components_from_edges(
        find_near_duplicate_edges(distinct, radius, tree_size)
    )
    linked = materialize(
        distinct.join(components.toDF("fingerprint", "component"), "fingerprint")
    )
    representatives = (
        linked.groupBy("component").agg(min_identity).toDF("component", "first")
    )
    hot_keys = detect_hot_keys(linked, "component")
    resolved = join_skewed(
        linked.drop("identity"),
        representatives,
        "component",
        hot=hot_keys,
        by="fingerprint",
    )
    representative_lookup = distinct.join(resolved, "fingerprint", "left").selectExpr(
        "fingerprint", "coalesce(first, identity) AS first"
    )
    return join_skewed(
        rows,
        representative_lookup,
        "fingerprint",
        hot=detect_hot_keys(rows, "fingerprint"),
    )


def _build_shard_trees(
    fingerprints: DataFrame, radius: int, tree_size: int
) -> DataFrame:
    """Build each shard's BK-trees, hashing large shards into parts of about ``tree_size`` nodes."""
    masks = F.array(
        *(
            F.lit(m).cast("long")
            for m in compute_shard_masks(fingerprints.count(), radius)
        )
    )
    keyed = fingerprints.select("fingerprint", F.explode(masks).alias("mask"))
    keyed = keyed.withColumn("bits", F.expr("fingerprint & mask"))
    sizes = keyed.groupBy("mask", "bits").count().where("count > 1")
    part = F.expr(
        f"CAST(pmod(xxhash64(fingerprint), ceil(count / {tree_size})) AS int) AS part"
    )
    shards = (
        join_skewed(keyed, sizes, ["mask", "bits"])
        .groupBy("mask", "bits", "count", part)
        .agg(F.expr("sort_array(collect_list(fingerprint)) AS nodes"))
    )

    def build_trees(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            yield *batch.columns, [
                BKTree.of(nodes).parents for nodes in batch["nodes"].to_pylist()
            ]

    shard_schema = "mask long, bits long, shard_size long, part int"
    return map_batches(
        shards, build_trees, f"{shard_schema}, nodes array<long>, parents array<int>"
    )


def _find_tree_edges(trees: DataFrame, radius: int, broadcast: bool) -> DataFrame:
    """Search for each tree's fingerprints in that tree and all earlier trees of the same shard.

    Search rows are small but CPU-intensive, so they are repartitioned across all cores.
    """
    probes = trees.selectExpr(
        "mask", "bits", "nodes AS probes", "explode(sequence(0, part)) AS part"
    )
    searches = probes.join(
        F.broadcast(trees) if broadcast else trees, ["mask", "bits", "part"]
    )

    def search_trees(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            union_find = _UnionFind()
            for probe_values, *tree_fields in zip(*batch.to_pydict().values()):
                tree = BKTree(*tree_fields)
                for probe in probe_values:
                    for neighbour in tree.within(probe, radius):
                        union_find.unite(probe, neighbour)
            yield union_find.stars()

    pair_key = F.expr("xxhash64(mask, probes[0], nodes[0])")
    partitioned = spread(
        searches.select("probes", "nodes", "parents", pair_key.alias("pair")), "pair"
    )
    return map_batches(partitioned.drop("pair"), search_trees, "high long, low long")


def _find_midpoint_edges(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Link fingerprints via shared midpoints, which exist exactly for pairs within the radius.

    Each fingerprint emits all points up to half the radius away (2,081 at radius 4). At most that
    many fingerprints share a point, so the work is linear and there are no hot keys. Fingerprints
    sharing a point are linked to a hub, one that is close enough to the point to match them all.
    """
    num_partitions = 1 + fingerprints.count() // _MIDPOINT_ROWS_PER_TASK
    points = fingerprints.repartition(num_partitions, "fingerprint").selectExpr(
        "fingerprint", "fingerprint AS point", "64 AS bit"
    )
    for _ in range(_half_radius(radius)):
        # Flip bits in descending order so each point is emitted once; -1 means no further flips.
        expanded = points.withColumn(
            "bit", F.expr("explode(sequence(-1, greatest(bit - 1, -1)))")
        )
        points = expanded.withColumn(
            "point", F.expr("point ^ IF(bit < 0, 0, shiftleft(1L, bit))")
        )
    hub_condition = f"bit_count(fingerprint ^ point) <= {radius // 2}"
    return (
        points.groupBy("point")
        .agg(
            F.expr(f"min(fingerprint) FILTER (WHERE {hub_condition}) AS hub"),
            F.collect_list("fingerprint").alias("members"),
        )
        .selectExpr("hub", "explode(members) AS member")
        .where("member != hub")
        .selectExpr("greatest(member, hub) AS high", "least(member, hub) AS low")
    )


def _half_radius(radius: int) -> int:
    return (radius + 1) // 2


class _UnionFind:
    """Union-find over one batch of fingerprints. Each set's root is its minimum value."""

    def __init__(self):
        self._lower: dict[int, int] = {}

    def unite(self, left: int, right: int) -> None:
        left, right = self._root(left), self._root(right)
        if left != right:
            self._lower[max(left, right)] = min(left, right)

    def stars(self) -> Columns:
        members = list(self._lower)
        return members, [self._root(member) for member in members]

    def _root(self, member: int) -> int:
        while (parent := self._lower.get(member)) is not None:
            self._lower[member] = member = self._lower.get(parent, parent)
        return member


def _hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) & _ALL_BITS).bit_count()
