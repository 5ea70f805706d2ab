"""Algorithms on an undirected graph, represented as a DataFrame of distinct edges ``(a, b)``.

Each iteration pre-aggregates by node and uses joins that AQE can split on skew, so a high-degree node never
ends up in a single task. Iterations are checkpointed to shared storage, so losing an executor costs one iteration.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    octet_length,
    when,
    zeroifnull,
)

from riskframe.operators.relational import (
    explode_rows,
    join_aggregate,
    project,
    union_by_name,
)
from riskframe.sources.scratch import Staged, materialize

# Maximum iterations in one query plan before materializing to truncate the lineage.
_STEPS_PER_PLAN = 16
# Broadcast node sets whose measured size is within this threshold, to avoid shuffling the edges.
_BROADCAST_BYTES = 32 << 20
_BYTES_PER_ROW = 32


def compute_degrees(links: DataFrame) -> DataFrame:
    """Return ``(node, degree)`` for every node."""
    return (
        links.select(explode(array("a", "b")).alias("node"))
        .groupBy("node")
        .agg(count("*").alias("degree"))
    )


def connected_components(links: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for every node connected to another. The component ID is its smallest node.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce
    and Beyond" (2014). Neither increases the edge count, and a path of n nodes takes about log n of each.
    """
    oriented_edges = project(
        links, {"high": greatest("a", "b"), "low": least("a", "b")}
    )
    current = Staged(oriented_edges.filter(col("high") != col("low")).distinct())
    step, next_step = _large_star, _small_star
    unchanged_steps = 0
    while unchanged_steps < 2 and current.rows:
        new_edges = (
            step(current.frame.select("high", "low"))
            .groupBy("high", "low")
            .agg(F.max("moved").alias("moved"))
        )
        previous = current
        current = Staged(new_edges, moved=count_if("moved"))
        previous.discard()
        unchanged_steps = 0 if current.totals["moved"] else unchanged_steps + 1
        step, next_step = next_step, step
    members = project(current.frame, {"node": "high", "component": "low"})
    return members.unionByName(
        project(current.frame, {"node": "low", "component": "low"}).distinct()
    )


def _large_star(links: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that node's smallest neighbour, if it has a smaller one."""
    min_neighbours = links.groupBy(col("high").alias("low")).agg(
        F.min("low").alias("smallest")
    )
    return project(
        join_aggregate(links, min_neighbours, "low", "left"),
        {
            "high": "high",
            "low": coalesce("smallest", "low"),
            "moved": col("smallest").isNotNull(),
        },
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Keep each node's edge to its smallest neighbour, and reconnect its other smaller neighbours to that one."""
    min_neighbours = links.groupBy("high").agg(F.min("low").alias("smallest"))
    is_moved = col("low") != col("smallest")
    return project(
        join_aggregate(links, min_neighbours, "high"),
        {
            "high": when(is_moved, col("low")).otherwise(col("high")),
            "low": "smallest",
            "moved": is_moved,
        },
    )


def find_nearest_sources(links: DataFrame, sources: DataFrame) -> DataFrame:
    """Return ``(node, hops, source)`` for every node reachable from ``sources``, using multi-source BFS.

    ``source`` is the nearest source, with ties broken by smallest ID. A frontier's neighbours can only be in
    the previous, current or next frontier, so no visited set is needed.
    """
    directed_edges = _symmetrize_edges(links)
    frontier = Staged(
        project(sources, {"node": "node", "hops": lit(0), "source": "node"}).distinct()
    )
    levels = [frontier.frame]
    previous = frontier.frame.limit(0)
    hops = 0
    while frontier.rows:
        hops += 1
        neighbours = directed_edges.join(frontier.frame, "node").groupBy(
            col("neighbour").alias("node")
        )
        candidates = neighbours.agg(
            lit(hops).alias("hops"), F.min("source").alias("source")
        )
        previous, frontier = frontier.frame, Staged(
            candidates.join(
                union_by_name([previous, frontier.frame]), "node", "left_anti"
            )
        )
        levels.append(frontier.frame)
        if len(levels) > _STEPS_PER_PLAN:
            levels = [materialize(union_by_name(levels))]
    return union_by_name(levels)


def k_core(links: DataFrame, k: int) -> DataFrame:
    """Return ``(node, degree)`` within the k-core, the maximal subgraph in which every degree is at least ``k``.

    Each iteration updates only the degree table: it removes nodes below ``k`` and decrements their neighbours'
    degrees. The edges are pruned only once the node count has halved since they were last pruned.
    """
    is_below_k = col("degree") < k
    node_bytes = octet_length(col("node").cast("string")) + _BYTES_PER_ROW
    metrics = {
        "weak": count_if(is_below_k),
        "weak_bytes": F.sum(when(is_below_k, node_bytes)),
    }
    nodes = Staged(compute_degrees(links), **metrics)
    n_nodes_at_last_prune = nodes.rows
    while nodes.totals["weak"]:
        retained = nodes.frame.filter(~is_below_k)
        n_retained = nodes.rows - nodes.totals["weak"]
        if 2 * n_retained <= n_nodes_at_last_prune:
            for endpoint in ("a", "b"):
                links = links.join(
                    project(retained, {endpoint: "node"}), endpoint, "left_semi"
                )
            links = materialize(links)
            n_nodes_at_last_prune = n_retained
            new_degrees = compute_degrees(links)
        else:
            removed = nodes.frame.filter(is_below_k)
            removed = (
                broadcast(removed)
                if nodes.totals["weak_bytes"] <= _BROADCAST_BYTES
                else removed
            )
            decrements = (
                _symmetrize_edges(links)
                .join(removed, "node", "left_semi")
                .groupBy(col("neighbour").alias("node"))
                .count()
            )
            decremented_degree = (col("degree") - zeroifnull("count")).alias("degree")
            new_degrees = retained.join(decrements, "node", "left").select(
                "node", decremented_degree
            )
        with nodes:
            nodes = Staged(new_degrees, **metrics)
    return nodes.frame


def personalized_pagerank(
    links: DataFrame, sources: DataFrame, n_iterations: int, damping: float
) -> DataFrame:
    """Return ``(node, degree, rank)`` after a fixed number of iterations, starting from rank 1 at each source.

    In each iteration, a node distributes ``damping`` of its rank evenly among its neighbours, and every source
    gains ``1 - damping``. Iterations share a query plan, so the edges are shuffled once and the exchange is reused.
    """
    directed_edges = _symmetrize_edges(links)
    seeds = sources.select("node").distinct().withColumn("base", lit(1.0))
    nodes = materialize(
        compute_degrees(links).join(seeds, "node", "left").fillna(0.0, "base")
    )
    ranks = nodes.select("node", "degree", col("base").alias("rank"))
    for iteration in range(1, n_iterations + 1):
        contribs = ranks.select("node", (col("rank") / col("degree")).alias("share"))
        messages = join_aggregate(directed_edges, contribs, "node")
        received = messages.groupBy(col("neighbour").alias("node")).agg(
            F.sum("share").alias("received")
        )
        rank = (1 - damping) * col("base") + damping * col("received")
        ranks = received.join(nodes, "node").select(
            "node", "degree", rank.alias("rank")
        )
        if iteration % _STEPS_PER_PLAN == 0:
            ranks = materialize(ranks)
    return ranks


def _symmetrize_edges(links: DataFrame) -> DataFrame:
    return links.select(
        explode_rows([{"node": "a", "neighbour": "b"}, {"node": "b", "neighbour": "a"}])
    )
