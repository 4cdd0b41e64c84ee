"""Graph algorithms implemented as iterative joins, with each pass staged to shared storage.

Undirected edge lists have columns ``a`` and ``b``. Directed edge lists have columns ``source``,
``target`` and ``weight``.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from playlog.operators.joins import ROWS_PER_TASK, prepare_for_skew_join
from playlog.workspace import stage

_STEPS_PER_PASS = 10


def symmetrize_edges(edges: DataFrame, *extra_cols: str) -> DataFrame:
    """Return each undirected edge in both directions, as ``node`` and ``neighbour``."""
    return edges.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)", *extra_cols)


def _min_lower_neighbour(edges: DataFrame, join_key: str) -> DataFrame:
    """Return each node's minimum lower neighbour as ``lowest``, keyed by ``join_key``."""
    return prepare_for_skew_join(
        edges.groupBy(col("high").alias(join_key)).agg(F.min("low").alias("lowest"))
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's ``low`` endpoint with that node's minimum lower neighbour, if any."""
    return edges.join(_min_lower_neighbour(edges, "low"), "low", "left").selectExpr(
        "high", "coalesce(lowest, low) AS low", "lowest IS NOT NULL AS moved"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to the minimum of those neighbours."""
    return (
        edges.join(_min_lower_neighbour(edges, "high"), "high")
        .groupBy(expr("if(low = lowest, high, low) AS high"), expr("lowest AS low"))
        .agg(expr("bool_or(moved OR low != lowest) AS moved"))
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to the minimum node in its component (``root``), omitting the roots.

    Uses the alternating star contraction of Kiveris et al. (2014). The number of passes is
    logarithmic in the path length, and no node's neighbours are ever collected into a list.
    """
    edges = edges.filter("a != b").selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low"
    )
    edges = stage(edges.distinct(), "links")
    while True:
        edges = stage(_small_star(stage(_large_star(edges), "links")), "links")
        if edges.filter("moved").isEmpty():
            return edges.selectExpr("high AS node", "low AS root")


def shortest_paths(edges: DataFrame, origin: DataFrame) -> DataFrame:
    """Run a breadth-first search from the ``origin`` node.

    Returns each reachable ``node`` with its distance in ``hops`` and minimum predecessor, ``via``.
    """
    adjacency = stage(
        symmetrize_edges(edges).selectExpr("node AS via", "neighbour AS node"), "links"
    )
    start = origin.selectExpr("node", "0 AS hops", "nullif(node, node) AS via")
    levels = [stage(start, "level")]
    for hops in count(1):
        # Edges are undirected, so any neighbour already visited is in one of the last two levels.
        visited = levels[-1].unionByName(levels[-2]) if hops > 1 else levels[-1]
        neighbours = (
            adjacency.join(levels[-1].selectExpr("node AS via"), "via", "left_semi")
            .groupBy("node")
            .agg(lit(hops).alias("hops"), F.min("via").alias("via"))
        )
        frontier = stage(neighbours.join(visited, "node", "left_anti"), "level")
        if frontier.isEmpty():
            break
        levels.append(frontier)
    file_paths = [path for level in levels for path in level.inputFiles()]
    return edges.sparkSession.read.schema(start.schema).parquet(*file_paths)


def pagerank(
    nodes: DataFrame, edges: DataFrame, damping: float, tolerance: float
) -> DataFrame:
    """Compute each ``node``'s PageRank as ``share``, to within a relative ``tolerance``.

    The random walk follows an edge with probability ``damping``; otherwise, and at dangling nodes,
    it restarts at a random node. Visits per restart solve ``v = 1 + damping * P'v``, which needs no
    global sum per iteration. If one more iteration would change every ``v`` by between ``lo`` and
    ``hi``, the relative error is at most ``(hi - lo) / (1 - hi)``. Iteration stops once this bound
    is within ``tolerance``.
    """
    out_totals = edges.groupBy("source").agg(
        F.sum("weight").alias("total"), F.count("*").alias("fan")
    )
    transitions = edges.join(prepare_for_skew_join(out_totals), "source").selectExpr(
        "source", "target", f"{damping}D * weight / total AS chance", "fan"
    )
    # Zero-probability self-loops keep every node in the result and carry its previous value.
    self_loops = nodes.selectExpr(
        "node AS source", "node AS target", "0D AS chance", "0L AS fan"
    )
    transitions = stage(transitions.unionByName(self_loops), "walk-steps")
    is_skewed = not transitions.filter(col("fan") > ROWS_PER_TASK).isEmpty()

    def run_iteration(visits: DataFrame) -> DataFrame:
        source_visits = visits.selectExpr("node AS source", "visits")
        visits_sql = "1 + sum(chance * visits)"
        return (
            transitions.join(
                prepare_for_skew_join(source_visits) if is_skewed else source_visits,
                "source",
            )
            .groupBy(col("target").alias("node"))
            .agg(
                expr(f"{visits_sql} AS visits"),
                expr(f"{visits_sql} - max(if(chance = 0, visits, NULL)) AS change"),
            )
        )

    visits = nodes.selectExpr("node", "1D AS visits")
    while True:
        for _ in range(_STEPS_PER_PASS):
            visits = run_iteration(visits)
        visits = stage(visits, "visits")
        stats = visits.selectExpr(
            "min(change)", "max(change)", "avg(change)", "sum(visits)"
        )
        min_delta, max_delta, mean_delta, total = stats.first()
        if total is None or max_delta - min_delta <= tolerance * (1 - max_delta):
            return visits.select("node", (col("visits") / total).alias("share"))
        # Rescale so the changes sum to zero, which removes the slowest-converging error component.
        visits = visits.select(
            "node", (1 + (col("visits") - 1) / (1 - mean_delta)).alias("visits")
        )


def _community_volumes(nodes: DataFrame, label_col: str, volume_col: str) -> DataFrame:
    """Sum node degrees per community under the given column names, prepared for a skew join."""
    return prepare_for_skew_join(
        nodes.groupBy(col("label").alias(label_col)).agg(
            F.sum("degree").alias(volume_col)
        )
    )


def _community_edge_weights(adjacency: DataFrame, nodes: DataFrame) -> DataFrame:
    """Count edges (``ties``) from each community ``label`` to each ``other``, including itself."""
    return (
        adjacency.join(nodes.selectExpr("node", "label"), "node")
        .join(nodes.selectExpr("node AS neighbour", "label AS other"), "neighbour")
        .groupBy("label", "other")
        .agg(F.count("*").alias("ties"))
    )


def _modularity(adjacency: DataFrame, nodes: DataFrame, total_degree: int) -> float:
    internal_terms = (
        _community_edge_weights(adjacency, nodes)
        .filter("label = other")
        .selectExpr("ties AS term")
    )
    expected_terms = _community_volumes(nodes, "label", "volume").selectExpr(
        f"-pow(volume, 2) / {total_degree} AS term"
    )
    return (
        internal_terms.unionByName(expected_terms).agg(F.sum("term")).first()[0]
        / total_degree
    )


def _merge_communities(
    adjacency: DataFrame, nodes: DataFrame, total_degree: int
) -> DataFrame | None:
    """Apply one pass of merges guaranteed to increase modularity, or return ``None`` if none can.

    Each community selects the neighbour with the highest modularity gain. Mutual pairs merge, and
    the globally best pair is always mutual. Other communities that selected either member of a pair
    are merged in too, provided their gain stays positive even if all of them join.
    """
    gain = f"ties * {total_degree}D - double(volume) * other_volume"
    tie_breaker = "xxhash64(least(label, other), greatest(label, other))"
    best_matches = (
        _community_edge_weights(adjacency, nodes)
        .filter("label != other")
        .join(_community_volumes(nodes, "label", "volume"), "label")
        .join(_community_volumes(nodes, "other", "other_volume"), "other")
        .filter(f"{gain} > 0")
        .groupBy("label", "volume")
        .agg(expr(f"max(struct({gain}, {tie_breaker}, other, ties)) AS pick"))
        .select("label", "volume", "pick.other", "pick.ties")
    )
    best_matches = stage(best_matches, "merge-picks")
    if best_matches.isEmpty():
        return None
    mutual_pairs = best_matches.join(
        best_matches.selectExpr("other AS label", "label AS other"), ["label", "other"]
    )
    candidates = best_matches.join(
        mutual_pairs.selectExpr(
            "label AS other", "other AS partner", "least(label, other) AS merged"
        ),
        "other",
    )
    totals = candidates.groupBy("merged").agg(F.sum("volume").alias("total"))
    merges = candidates.join(prepare_for_skew_join(totals), "merged").filter(
        f"label = partner OR ties * {total_degree}D > double(volume) * (total - volume)"
    )
    relabelled = nodes.join(
        prepare_for_skew_join(merges.select("label", "merged")), "label", "left"
    )
    return stage(
        relabelled.selectExpr("node", "degree", "coalesce(merged, label) AS label"),
        "labels",
    )


def _reassign_nodes(
    adjacency: DataFrame, nodes: DataFrame, total_degree: int
) -> DataFrame:
    """Assign each node to its own or a neighbouring community, maximising its modularity gain."""
    candidate_labels = (
        adjacency.join(
            nodes.selectExpr("node AS neighbour", "label AS offer"), "neighbour"
        )
        .selectExpr("node", "offer", "1 AS ties")
        .unionByName(nodes.selectExpr("node", "label AS offer", "0 AS ties"))
        .groupBy("node", "offer")
        .agg(F.sum("ties").alias("ties"))
    )
    gain = f"ties - degree / {total_degree} * (volume - if(offer = label, degree, 0))"
    reassigned = (
        candidate_labels.join(nodes, "node")
        .join(_community_volumes(nodes, "offer", "volume"), "offer")
        .groupBy("node", "degree")
        .agg(expr(f"max_by(offer, struct({gain}, offer = label, offer)) AS label"))
    )
    return stage(reassigned, "labels")


def detect_communities(edges: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Assign a community ``label`` to each ``node`` in ``edges`` by greedy modularity optimisation.

    Communities start as single nodes and merge in passes until no merge increases modularity. All
    nodes are then reassigned simultaneously; if that improves modularity by more than ``tolerance``
    it is accepted and merging resumes. Every accepted step increases modularity, so the algorithm
    terminates without an iteration limit.
    """
    adjacency = stage(symmetrize_edges(edges), "links")
    nodes = adjacency.groupBy("node").agg(F.count("*").alias("degree"))
    nodes = stage(nodes.withColumn("label", col("node")), "labels")
    total_degree = adjacency.count()
    while total_degree:
        while (
            merged := _merge_communities(adjacency, nodes, total_degree)
        ) is not None:
            nodes = merged
        reassigned = _reassign_nodes(adjacency, nodes, total_degree)
        if (
            _modularity(adjacency, reassigned, total_degree)
            <= _modularity(adjacency, nodes, total_degree) + tolerance
        ):
            break
        nodes = reassigned
    return nodes.select("node", "label")


def assign_group_ids(members: DataFrame, *sum_cols: str) -> DataFrame:
    """Replace ``label`` with ``group_id`` (the group's minimum ``node``) and add ``group_size``.

    Each column in ``sum_cols`` is summed over the group into ``group_<column>``.
    """
    groups = members.groupBy("label").agg(
        F.min("node").alias("group_id"),
        F.count("*").alias("group_size"),
        *(F.sum(name).alias(f"group_{name}") for name in sum_cols),
    )
    return members.join(prepare_for_skew_join(groups), "label").drop("label")
