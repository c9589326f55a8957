"""Sharding by balanced label propagation (Ugander and Backstrom, 2013), using the DataFrame API.

Documents with edges start in random shards. In each iteration, every document finds the shard with
most of its neighbours. If two neighbours both propose a move, only the higher-priority one may
proceed, so every move reduces the edge cut. Quotas then allow equal numbers of moves in each
direction between two shards, plus extra moves while the target has spare capacity.

Full shards would stall propagation, so they may temporarily exceed their target size. Rebalancing
then moves the surplus, keeping neighbours together, and isolated documents fill the free slots.
"""

import itertools
import logging
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reachmill.errors import SettingsError
from reachmill.llm.corpus import wrap_rows, doc_id
from reachmill.llm.prefix_sums import with_prefix_sum
from reachmill.llm.ranking import with_rank
from reachmill.operators.hot_keys import Hot, detect_hot_keys
from reachmill.operators.joins import join_skewed
from reachmill.sources.workspace import IterationMaterializer, materialize

log = logging.getLogger(__name__)

# Capped because tables with one row per shard are collected and broadcast.
MAX_SHARDS = 100_000
# Rows are ranked in slices, keyed by this many leading bits of their random key.
_SLICE_BITS = 12


def build_group_edges(df: DataFrame, group_col: str) -> DataFrame:
    """Link each ``doc_id`` to its group's minimum id (``neighbour``), ignoring null groups."""
    members = df.select(doc_id(), F.col(group_col).alias("group"))
    min_ids = members.groupBy("group").agg(F.min("doc_id").alias("neighbour"))
    edges = join_skewed(
        members, min_ids, "group", hot=detect_hot_keys(members, "group"), by="doc_id"
    )
    return edges.where("doc_id != neighbour").drop("group")


def shard_rows(
    df: DataFrame, group_col: str, num_shards: int, seed: int = 0
) -> DataFrame:
    """Assign each row a unique (``shard``, ``slot``), including duplicates and rows without an id.

    Rows with the same non-null value in ``group_col`` are linked. The rows are sorted and
    materialized, so they should be narrow. See ``assign_shards`` for details.
    """
    wrapped = materialize(
        wrap_rows(df.drop("shard", "slot"), F.col(group_col).alias("group"))
    )
    ranked, _ = with_rank(wrapped, F.xxhash64(F.col("row").cast("string")))
    nodes = ranked.withColumnRenamed("rank", "doc_id")
    assignments = assign_shards(
        nodes, build_group_edges(nodes, "group"), num_shards, seed=seed
    )
    return nodes.join(assignments, "doc_id").select("row.*", "shard", "slot")


def assign_shards(
    docs: DataFrame,
    links: DataFrame,
    num_shards: int,
    tolerance: float = 0.001,
    slack: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Assign each distinct ``doc_id`` a ``shard`` and a ``slot`` within it, both 0-based.

    Shard sizes differ by at most one document, and slots are in random order. Duplicate ids count
    as one document, as do null ids. ``links`` has columns ``doc_id`` and ``neighbour``; direction,
    duplicates and links to unknown documents are ignored. A group larger than a shard fills one
    shard and is split. The seed determines how ties are broken. Empty input gives an empty
    result.

    Propagation stops when no document can move, or when two consecutive iterations each reduce the
    edge cut by less than the fraction ``tolerance`` of all edges. During propagation, a shard may
    exceed its target size by the fraction ``slack``.
    """
    if not 1 <= num_shards <= MAX_SHARDS:
        raise SettingsError(f"the number of shards must be from 1 to {MAX_SHARDS}")
    nodes = materialize(docs.select(doc_id()).distinct())
    edges = materialize(_symmetrize_edges(links, nodes))
    base_size, remainder = divmod(nodes.count(), num_shards)
    target_sizes = [base_size + (shard < remainder) for shard in range(num_shards)]

    linked = _rank_within_keys(
        edges.select("doc_id").distinct(), [], _random_key(seed, "start")
    )
    assignments = materialize(
        linked.selectExpr("doc_id", f"CAST(before % {num_shards} AS int) AS shard")
    )
    hot_keys = detect_hot_keys(edges, "neighbour")
    capacity = F.lit(int(target_sizes[0] * (1 + slack)))
    assignments = _propagate_labels(
        assignments, edges, hot_keys, capacity, tolerance, seed
    )
    assignments = _rebalance_shards(assignments, edges, hot_keys, target_sizes, seed)

    isolated = _rank_within_keys(
        nodes.join(assignments, "doc_id", "left_anti"), [], _random_key(seed, "fill")
    )
    shard = _shard_for_free_slot(
        target_sizes, _counts(assignments, num_shards), F.col("before")
    )
    all_assignments = materialize(
        assignments.unionByName(isolated.select("doc_id", shard.alias("shard")))
    )
    slots = _rank_within_keys(all_assignments, ["shard"], _random_key(seed, "slot"))
    return slots.selectExpr("doc_id", "shard", "before AS slot")


def _symmetrize_edges(links: DataFrame, nodes: DataFrame) -> DataFrame:
    edges = links.select(doc_id(), F.col("neighbour").cast("long")).where(
        "doc_id != neighbour"
    )
    for endpoint in ("doc_id", "neighbour"):
        edges = join_skewed(edges, nodes.toDF(endpoint), endpoint, "left_semi")
    return edges.selectExpr(
        "stack(2, doc_id, neighbour, neighbour, doc_id) AS (doc_id, neighbour)"
    ).distinct()


def _propagate_labels(
    assignments: DataFrame,
    edges: DataFrame,
    hot_keys: Hot,
    capacity: Column,
    tolerance: float,
    seed: int,
) -> DataFrame:
    min_gain = tolerance * edges.count() / 2
    low_gain_iterations = 0
    assignment_store = IterationMaterializer()
    move_store = IterationMaterializer()
    for iteration in itertools.count(1):
        sizes = assignments.groupBy("shard").count()
        free_capacity = F.broadcast(
            sizes.select("shard", capacity - F.col("count")).toDF("target", "room")
        )
        proposals = move_store.save(
            _propose_moves(
                assignments,
                edges,
                hot_keys,
                free_capacity,
                _random_key(seed, f"pass {iteration}"),
            )
        )
        if proposals.isEmpty():
            return assignments
        moves = move_store.save(
            _apply_move_quotas(
                move_store.save(_resolve_move_conflicts(proposals, edges, hot_keys))
            )
        )
        (total_gain,) = moves.selectExpr("coalesce(sum(gain), 0)").first()
        log.info("pass %d joined %d links", iteration, total_gain)
        if total_gain:
            shard = F.coalesce("target", "shard").alias("shard")
            assignments = assignment_store.save(
                assignments.join(moves, "doc_id", "left").select("doc_id", shard)
            )
        low_gain_iterations = low_gain_iterations + 1 if total_gain < min_gain else 0
        if not total_gain or low_gain_iterations == 2:
            return assignments


def _rebalance_shards(
    assignments: DataFrame,
    edges: DataFrame,
    hot_keys: Hot,
    target_sizes: list[int],
    seed: int,
) -> DataFrame:
    """Move surplus documents from oversized shards into free slots in other shards.

    Documents with no neighbour in their shard move first. The rest move in order of their hashed
    *anchor*, the minimum id among the document and its same-shard neighbours, and fill the free
    slots in that order. This splits at most one group per shard.
    """
    counts = _counts(assignments, len(target_sizes))
    if all(map(int.__le__, counts, target_sizes)):
        return assignments
    neighbours = join_skewed(
        edges, assignments.toDF("neighbour", "shard"), "neighbour", hot=hot_keys
    )
    min_neighbours = neighbours.groupBy("doc_id", "shard").agg(
        F.min("neighbour").alias("neighbour")
    )
    with_neighbour = materialize(
        assignments.join(min_neighbours, ["doc_id", "shard"], "left")
    )
    anchor_hash = F.xxhash64(F.lit(seed), F.least("doc_id", "neighbour"))
    ranked, _ = with_rank(
        with_neighbour,
        F.col("shard"),
        F.isnull("neighbour"),
        anchor_hash,
        F.col("doc_id"),
    )

    def get_for_shard(values: Iterable[int]) -> Column:
        return F.get(_array_literal(values), "shard")

    surpluses = (max(count - size, 0) for count, size in zip(counts, target_sizes))
    overflow_index = (
        F.col("rank")
        - get_for_shard(itertools.accumulate(counts, initial=1))
        - get_for_shard(target_sizes)
    )
    slot_index = overflow_index + get_for_shard(
        itertools.accumulate(surpluses, initial=0)
    )
    shard = F.when(overflow_index < 0, F.col("shard")).otherwise(
        _shard_for_free_slot(target_sizes, counts, slot_index)
    )
    return materialize(ranked.select("doc_id", shard.alias("shard")))


def _counts(assignments: DataFrame, num_shards: int) -> list[int]:
    counts_by_shard = dict(assignments.groupBy("shard").count().collect())
    return [counts_by_shard.get(shard, 0) for shard in range(num_shards)]


def _shard_for_free_slot(
    target_sizes: list[int], counts: list[int], slot_index: Column
) -> Column:
    """Map a 0-based index over all free slots to the shard that contains that slot."""
    free_slots = (max(size - count, 0) for size, count in zip(target_sizes, counts))
    return _bisect(list(itertools.accumulate(free_slots)), slot_index)


def _array_literal(values: Iterable[int]) -> Column:
    return F.from_json(F.lit(str(list(values))), "array<bigint>")


def _propose_moves(
    assignments: DataFrame,
    edges: DataFrame,
    hot_keys: Hot,
    free_capacity: DataFrame,
    random_key: Column,
) -> DataFrame:
    """Return the documents that would ``gain`` neighbours by moving, with their best ``target``."""
    neighbours = join_skewed(
        edges, assignments.toDF("neighbour", "target"), "neighbour", hot=hot_keys
    )
    return (
        neighbours.groupBy("doc_id", "target")
        .count()
        .join(free_capacity, "target")
        .join(assignments, "doc_id")
        .groupBy("doc_id", "shard")
        .agg(
            F.expr("max(count) - sum(IF(target = shard, count, 0)) AS gain"),
            F.expr("max(struct(count, room, target)) AS best"),
        )
        .where("gain > 0")
        .select(
            "doc_id",
            "shard",
            "best.target",
            "best.room",
            "gain",
            random_key.alias("lot"),
        )
    )


def _resolve_move_conflicts(
    proposals: DataFrame, edges: DataFrame, hot_keys: Hot
) -> DataFrame:
    """Keep proposals that outrank all neighbours' proposals. Moves to a full shard rank last."""
    priority = F.expr("struct(room > 0 AS open, gain, lot, doc_id)")
    priorities = proposals.select("doc_id", priority).toDF("neighbour", "rival")
    neighbour_priorities = join_skewed(edges, priorities, "neighbour", hot=hot_keys)
    max_priorities = neighbour_priorities.groupBy("doc_id").agg(
        F.max("rival").alias("rival")
    )
    candidates = proposals.join(max_priorities, "doc_id", "left")
    return candidates.where(F.isnull("rival") | (priority > F.col("rival"))).drop(
        "rival"
    )


def _apply_move_quotas(proposals: DataFrame) -> DataFrame:
    """For each shard pair, accept the highest-gain moves that keep every shard within capacity."""
    pair_window = "OVER (PARTITION BY least(shard, target), greatest(shard, target))"
    running_window = "OVER (PARTITION BY target ORDER BY shard)"
    quotas = (
        proposals.groupBy("shard", "target", "room")
        .count()
        .withColumn(
            "swaps",
            F.expr(f"IF(count(*) {pair_window} = 2, min(count) {pair_window}, 0)"),
        )
        .withColumn(
            "claimed", F.expr(f"sum(count - swaps) {running_window} - (count - swaps)")
        )
        .selectExpr("shard", "target", "swaps + greatest(room - claimed, 0) AS quota")
    )
    ranked = _rank_within_keys(
        proposals, ["shard", "target"], F.col("lot"), -F.col("gain")
    )
    accepted = join_skewed(ranked, quotas, ["shard", "target"]).where("before < quota")
    return accepted.select("doc_id", "target", "gain")


def _bisect(bounds: list[int], value: Column) -> Column:
    """Count the ascending ``bounds`` that are at most ``value``, using binary search."""
    bounds_array = _array_literal(bounds)
    strides = F.lit([2**power for power in reversed(range(len(bounds).bit_length()))])

    def advance(count: Column, stride: Column) -> Column:
        return F.when(
            F.get(bounds_array, count + stride - 1) <= value, count + stride
        ).otherwise(count)

    return F.aggregate(strides, F.lit(0), advance)


def _random_key(seed: int, salt: str) -> Column:
    """Return a pseudorandom key per document that is deterministic across task retries."""
    return F.xxhash64(F.lit(seed), F.lit(salt), "doc_id")


def _rank_within_keys(
    df: DataFrame, keys: Sequence[str], random_key: Column, *order_by: Column
) -> DataFrame:
    """Add ``before``, the 0-based rank within each key, by ``order_by`` and then ``random_key``."""
    slice_key = F.struct(*order_by, F.shiftright(random_key, 64 - _SLICE_BITS))
    return with_prefix_sum(df, keys, slice_key, [random_key, "doc_id"], F.lit(1))
