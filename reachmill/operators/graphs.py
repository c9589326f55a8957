"""Graph algorithms as iterative joins. Intermediate results are materialized to truncate lineage."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachmill.operators.hot_keys import Hot, detect_hot_keys
from reachmill.operators.joins import join_skewed
from reachmill.sources.workspace import IterationMaterializer, materialize

_HUB_NODE_ID = -1
_MATERIALIZE_INTERVAL = 5


def connected_components(
    memberships: DataFrame, node_col: str, group_col: str
) -> DataFrame:
    """Label each node that shares a group with another by the minimum node ID in its component.

    Each group is reduced to one edge per member, pointing to the group's minimum node. Returns
    ``node_col`` and ``component``.
    """
    memberships = materialize(memberships.select(node_col, group_col))
    min_nodes = memberships.groupBy(group_col).agg(F.min(node_col).alias("low"))
    edges = join_skewed(
        memberships, min_nodes, group_col, hot=detect_hot_keys(memberships, group_col)
    )
    return connected_components_from_edges(
        edges.selectExpr(f"{node_col} AS high", "low")
    ).toDF(node_col, "component")


def connected_components_from_edges(edges: DataFrame) -> DataFrame:
    """Label the endpoints of ``high``-to-``low`` edges with their component's minimum node ID.

    Alternating large-star and small-star steps (Kiveris et al., 2014) converge in a number of
    iterations logarithmic in the length of the longest path. Returns ``node`` and
    ``component``.
    """
    materializer = IterationMaterializer()
    edges = materializer.save(edges.where("high > low").distinct())
    while not _is_star_forest(edges):
        edges = materializer.save(_small_star(_large_star(edges)))
    roots = edges.selectExpr("low AS high", "low").distinct()
    return edges.unionByName(roots).selectExpr("high AS node", "low AS component")


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's low endpoint with that endpoint's minimum lower neighbour, if any."""
    min_neighbours = (
        edges.groupBy("high").agg(F.min("low").alias("lowest")).toDF("low", "lowest")
    )
    joined = join_skewed(
        edges, min_neighbours, "low", "left", detect_hot_keys(edges, "low")
    )
    return joined.selectExpr("high", "coalesce(lowest, low) AS low")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its lower neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    joined = join_skewed(edges, min_neighbours, "high")
    return joined.selectExpr(
        "IF(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a lower neighbour has degree one."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    degrees = endpoints.groupBy("node").agg(
        F.expr("bool_or(is_high) AND count(*) > 1 AS tangled")
    )
    return degrees.where("tangled").isEmpty()


def page_rank(
    edges: DataFrame,
    source_cols: Sequence[str],
    target_cols: Sequence[str],
    weight_col: str,
    iterations: int = 20,
    damping: float = 0.85,
) -> DataFrame:
    """Compute weighted PageRank, returning ``source_cols``, ``weight_in`` and ``score`` per node.

    Random restarts and the scores of dangling nodes are distributed through a virtual hub node.
    Each iteration is then just a join and a sum, with no total to collect to the driver.
    """
    edges = materialize(edges.select(*source_cols, *target_cols, weight_col))
    target_as_source = [
        f"{column} AS {name}" for column, name in zip(target_cols, source_cols)
    ]
    outgoing = edges.selectExpr(
        *source_cols, "0 AS weight_in", f"{weight_col} AS weight_out"
    )
    incoming = edges.selectExpr(
        *target_as_source, f"{weight_col} AS weight_in", "0 AS weight_out"
    )
    nodes = materialize(
        outgoing.unionByName(incoming)
        .groupBy(*source_cols)
        .agg(
            F.expr("sum(weight_in) AS weight_in"),
            F.expr("sum(weight_out) AS weight_out"),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )
    num_nodes, num_dangling = nodes.selectExpr(
        "greatest(count(*), 1)", "count_if(weight_out = 0)"
    ).first()

    sources = nodes.selectExpr(*source_cols, "node AS origin", "weight_out")
    targets = nodes.selectExpr(*source_cols, "node", "weight_out = 0").toDF(
        *target_cols, "node", "dead_end"
    )
    edge_transitions = join_skewed(
        join_skewed(edges, sources, source_cols), targets, target_cols
    ).selectExpr(
        "origin", "node", "dead_end", f"{damping}D * {weight_col} / weight_out AS share"
    )
    hub_transitions = targets.selectExpr(
        f"{_HUB_NODE_ID}L AS origin",
        "node",
        "dead_end",
        f"{damping / num_nodes}D AS share",
    )
    transitions = _with_edges_to_hub(
        materialize(edge_transitions.unionByName(hub_transitions))
    )

    hub = edges.sparkSession.range(_HUB_NODE_ID, _HUB_NODE_ID + 1).select(
        "id", F.lit(num_dangling / num_nodes)
    )
    scores = nodes.select("node", F.lit(1 / num_nodes).alias("score")).union(hub)
    restart_sql = f"IF(origin = {_HUB_NODE_ID}, {(1 - damping) / damping}D, 0)"
    materializer = IterationMaterializer()
    hot_origins = detect_hot_keys(transitions, "origin")
    for iteration in range(1, iterations + 1):
        contributions = join_skewed(
            transitions,
            scores.toDF("origin", "score"),
            "origin",
            hot=hot_origins,
            by="node",
        )
        scores = contributions.groupBy("node").agg(
            F.expr(f"sum(share * (score + {restart_sql})) AS score")
        )
        if iteration % _MATERIALIZE_INTERVAL == 0:
            scores = materializer.save(scores)
    return nodes.join(scores, "node").select(*source_cols, "weight_in", "score")


def _with_edges_to_hub(transitions: DataFrame) -> DataFrame:
    """Copy transitions into dangling nodes to the hub, so it always holds their total score."""
    edges_to_hub = (
        transitions.where(f"dead_end OR origin = {_HUB_NODE_ID}")
        .groupBy("origin")
        .agg(
            F.expr(f"{_HUB_NODE_ID}L AS node"),
            F.expr("sum(IF(dead_end, share, 0)) AS share"),
        )
    )
    return materialize(transitions.drop("dead_end").unionByName(edges_to_hub))


def detect_communities(
    df: DataFrame, node_col: str, group_cols: Sequence[str]
) -> DataFrame:
    """Cluster nodes by how many groups they share, without enumerating node pairs.

    In each iteration, every group's most common community becomes a candidate for its members.
    Each node is assigned the candidate with the highest modularity gain: its edge weight to the
    candidate through those groups, minus the weight expected by chance. Each iteration is linear
    in the number of memberships, and the loop stops as soon as modularity fails to improve.

    Returns each node that shares a group, with ``strength`` (weighted degree) and ``community``.
    """
    memberships = df.select(*group_cols, F.col(node_col).alias("node")).distinct()
    peer_counts = (
        memberships.groupBy(*group_cols)
        .agg(F.expr("count(*) - 1 AS ties"))
        .where("ties > 0")
    )
    memberships = materialize(join_skewed(memberships, peer_counts, group_cols))
    (total_strength,) = memberships.selectExpr("coalesce(sum(ties), 0)").first()
    labels = memberships.groupBy("node").agg(
        F.expr("sum(ties) AS strength"), F.expr("node AS community")
    )
    materializer = IterationMaterializer()
    hot_nodes = detect_hot_keys(memberships, "node")
    labels = materializer.save(labels)
    modularity = _modularity(memberships, group_cols, labels, total_strength, hot_nodes)
    while total_strength:
        new_labels = materializer.save(
            _assign_best_community(
                memberships.drop("ties"), group_cols, labels, total_strength, hot_nodes
            )
        )
        if (
            new_modularity := _modularity(
                memberships, group_cols, new_labels, total_strength, hot_nodes
            )
        ) <= modularity:
            break
        labels, modularity = new_labels, new_modularity
    return labels.withColumnRenamed("node", node_col)


def _modularity(
    memberships: DataFrame,
    group_cols: Sequence[str],
    labels: DataFrame,
    total_strength: int,
    hot_nodes: Hot,
) -> int:
    """Return modularity scaled by ``total_strength`` squared, an integer that compares exactly."""
    labelled = join_skewed(memberships, labels, "node", hot=hot_nodes, by=group_cols)
    grouped = labelled.groupBy(*group_cols, "community")
    (internal_weight,) = (
        grouped.count().selectExpr("coalesce(sum(count * (count - 1)), 0)").first()
    )
    volume = F.expr("CAST(sum(strength) AS decimal(18)) AS volume")
    volumes = labels.groupBy("community").agg(volume)
    (sum_squared_volumes,) = volumes.selectExpr(
        "coalesce(sum(volume * volume), 0)"
    ).first()
    return internal_weight * total_strength - int(sum_squared_volumes)


def _assign_best_community(
    memberships: DataFrame,
    group_cols: Sequence[str],
    labels: DataFrame,
    total_strength: int,
    hot_nodes: Hot,
) -> DataFrame:
    volumes = labels.groupBy("community").agg(F.expr("sum(strength) AS volume"))
    hot_communities = detect_hot_keys(labels, "community")
    labels_with_volume = join_skewed(
        labels, volumes, "community", hot=hot_communities, by="node"
    )
    labelled = join_skewed(
        memberships, labels_with_volume, "node", hot=hot_nodes, by=group_cols
    )
    candidates = (
        labelled.groupBy(*group_cols, "community", "volume")
        .agg(F.expr("count(*) AS members"))
        .groupBy(*group_cols)
        .agg(F.expr("max(struct(members, volume, community)) AS nominee"))
    )
    # Exclude the node itself from its edge weight to the candidate, but floor the weight at 1 so
    # that the highest-strength nodes can seed communities in the first iteration.
    candidate_weights = join_skewed(labelled, candidates, group_cols).selectExpr(
        "node",
        "strength",
        "nominee.community AS candidate",
        "nominee.volume - IF(community = nominee.community, strength, 0) AS others",
        "greatest(nominee.members - IF(community = nominee.community, 1, 0), 1) AS ties",
    )
    return (
        candidate_weights.groupBy("node", "strength", "candidate", "others")
        .agg(F.expr(f"sum(ties) - strength * (others / {total_strength}) AS gain"))
        .groupBy("node", "strength")
        .agg(F.expr("max_by(candidate, struct(gain, candidate)) AS community"))
    )
