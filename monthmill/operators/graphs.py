"""Graph algorithms whose iteration count is logarithmic in the path length.

Each iteration is checkpointed to shared scratch storage to keep query plans small and tolerate
executor loss. Only the checkpoint backing the result is retained. Node lookups salt high-degree
nodes to avoid skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from monthmill.operators.rows import union_by_name
from monthmill.operators.skew import join_lookup
from monthmill.session import ScratchStorage, materialize

# Target number of edges per write task, to avoid small files as the graph shrinks.
_EDGES_PER_TASK = 100_000


def trace_roots(nodes: DataFrame, node: str, parent: str) -> DataFrame:
    """Add each node's ``root`` and ``depth`` using pointer jumping. ``node`` must be unique.

    A node with a null or unknown parent is its own root. Both columns are null for nodes whose
    path reaches a cycle. Each iteration replaces a node's ancestor with that ancestor's ancestor,
    doubling the distance covered. If no new path reaches a root, only cycles remain and it stops.
    """
    node_ids = nodes.select(col(node).alias("ancestor"))
    children = nodes.select(
        col(node).alias("id"), col(parent).alias("ancestor")
    ).dropna()
    edges = join_lookup(
        children, node_ids, "ancestor", member="id", how="semi"
    ).withColumns({"steps": lit(1).cast("bigint"), "rooted": lit(False)})
    scratch = ScratchStorage()
    paths = scratch.store(edges)
    should_continue = True
    while should_continue:
        paths, should_continue = _pointer_jump(paths, scratch)

    is_root = col("rooted").isNull()
    return nodes.join(paths.withColumnRenamed("id", node), node, "left").select(
        *nodes.columns,
        when(is_root, col(node)).when(col("rooted"), col("ancestor")).alias("root"),
        when(is_root, 0).when(col("rooted"), col("steps")).alias("depth"),
    )


def _pointer_jump(paths: DataFrame, scratch: ScratchStorage) -> tuple[DataFrame, bool]:
    """Double unresolved paths, and return whether some reached a root while others remain."""
    ancestor_paths = paths.select(
        col("id").alias("ancestor"),
        struct("ancestor", "steps", "rooted").alias("onward"),
    )
    unresolved = paths.filter(~col("rooted"))
    extended = join_lookup(
        unresolved, ancestor_paths, "ancestor", member="id", how="left"
    ).select(
        "id",
        coalesce("onward.ancestor", "ancestor").alias("ancestor"),
        (col("steps") + zeroifnull("onward.steps")).alias("steps"),
        coalesce("onward.rooted", lit(True)).alias("rooted"),
        lit(True).alias("jumped"),
    )
    continue_expr = bool_or(col("jumped") & col("rooted")) & bool_or(~col("rooted"))
    updated_paths, should_continue = scratch.store_and_measure(
        union_by_name([paths.filter("rooted").drop("jumped"), extended]),
        continue_expr.cast("int"),
    )
    scratch.release(paths)
    return updated_paths, bool(should_continue)


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to a representative node of its ``component``.

    Nodes with only self-loops are excluded. Uses randomised contraction (Bögeholz, Brand and Todor,
    "In-database connected component analysis", 2020): each iteration merges every node into the
    neighbour with the smallest hash, which shrinks any graph, including chains, by a constant
    factor on average. Labels are then propagated back through the iterations.
    """
    with ScratchStorage() as scratch:
        mappings = []
        normalised_edges = _normalise_edges(edges.toDF("a", "b"))
        current_edges, n_edges = scratch.store_and_measure(normalised_edges, count("*"))
        while n_edges or not mappings:
            n_tasks, previous_edges = n_edges // _EDGES_PER_TASK + 1, current_edges
            # Reuse each seed for two iterations so a star graph of any size collapses in the second.
            min_neighbours = _find_min_rank_neighbours(
                current_edges, seed=len(mappings) // 2
            )
            mappings.append(scratch.store(min_neighbours.coalesce(n_tasks)))
            contracted_edges = _contract_edges(current_edges, mappings[-1]).coalesce(
                n_tasks
            )
            current_edges, n_edges = scratch.store_and_measure(
                contracted_edges, count("*")
            )
            scratch.release(previous_edges)

        labels = mappings.pop()
        for mapping in reversed(mappings):
            final_labels = labels.toDF("component", "final")
            labels = join_lookup(
                mapping, final_labels, "component", member="node", how="left"
            ).select("node", coalesce("final", "component").alias("component"))
            labels = labels if mapping is mappings[0] else scratch.store(labels)
        return materialize(labels)


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    relabelled = edges
    for endpoint, other_endpoint in (("a", "b"), ("b", "a")):
        lookup_df = mapping.toDF(endpoint, f"new_{endpoint}")
        relabelled = join_lookup(
            relabelled, lookup_df, endpoint, member=other_endpoint, same_keys=edges
        )
    return _normalise_edges(relabelled.select("new_a", "new_b").toDF("a", "b"))


def _normalise_edges(edges: DataFrame) -> DataFrame:
    sorted_endpoints = least("a", "b").alias("a"), greatest("a", "b").alias("b")
    return edges.filter(col("a") != col("b")).select(*sorted_endpoints).distinct()


def _find_min_rank_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    rank_a, rank_b = (xxhash64(lit(seed), endpoint) for endpoint in ("a", "b"))
    candidates = edges.select(
        explode(array("a", "b")).alias("node"),
        when(rank_a <= rank_b, col("a")).otherwise(col("b")).alias("candidate"),
        least(rank_a, rank_b).alias("rank"),
    )
    return candidates.groupBy("node").agg(
        min_by("candidate", "rank").alias("component")
    )


def reachable_pairs(edges: DataFrame) -> DataFrame:
    """Return all reachable ``source`` and ``target`` pairs in a directed two-column edge list.

    ``distance`` is the shortest path length. A node on a cycle is reachable from itself.
    """
    walks, _ = _transitive_closure(_init_walks(edges), horizon=1, settle="shortest")
    return walks.select("source", "target", col("shortest").alias("distance"))


def compute_dependency_depths(edges: DataFrame) -> DataFrame:
    """Return the longest directed path length and number of other reachable nodes per ``source``.

    ``height`` is null if the source can reach a cycle; ``n_reached`` is always populated.
    """
    walks, horizon = _transitive_closure(
        _init_walks(edges), horizon=1, settle="shortest"
    )
    is_cycle = col("source") == col("target")
    cycle_nodes = walks.filter(is_cycle).select("target")
    cyclic_sources = walks.join(cycle_nodes, "target", "left_semi").select("source")
    acyclic_walks, _ = _transitive_closure(
        walks.join(cyclic_sources, "source", "left_anti"), horizon, settle="longest"
    )
    heights = acyclic_walks.groupBy("source").agg(F.max("longest").alias("height"))
    reachable_counts = walks.groupBy("source").agg(
        count_if(~is_cycle).alias("n_reached")
    )
    return reachable_counts.join(heights, "source", "left")


def _init_walks(edges: DataFrame) -> DataFrame:
    distinct_edges = edges.toDF("source", "target").dropna().distinct()
    return distinct_edges.withColumns({"shortest": lit(1), "longest": lit(1)})


def _transitive_closure(
    walks: DataFrame, horizon: int, settle: str
) -> tuple[DataFrame, int]:
    """Double ``horizon`` until all lengths in the ``settle`` column are below it and thus final.

    ``walks`` holds each pair's shortest and longest walk of at most ``horizon`` steps. Any longer
    walk has a prefix of exactly that length, so only walks of that length need to be extended.
    """
    scratch = ScratchStorage()
    walks, max_length = scratch.store_and_measure(walks, F.max(settle))
    while max_length >= horizon:
        frontier = walks.filter(col("longest") == horizon).select(
            "source", col("target").alias("via")
        )
        extended_walks = frontier.join(
            walks.withColumnRenamed("source", "via"), "via"
        ).select(
            "source",
            "target",
            (col("shortest") + horizon).alias("shortest"),
            (col("longest") + horizon).alias("longest"),
        )
        merged_walks = (
            union_by_name([walks, extended_walks])
            .groupBy("source", "target")
            .agg(F.min("shortest").alias("shortest"), F.max("longest").alias("longest"))
        )
        previous_walks = walks
        walks, max_length = scratch.store_and_measure(merged_walks, F.max(settle))
        scratch.release(previous_walks)
        horizon *= 2
    return walks, horizon
