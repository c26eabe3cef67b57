"""Graph algorithms over linked rows, with iteration counts logarithmic in the path length."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    greatest,
    isnull,
    least,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from ledgersync.functions.columns import alias_columns, estimate_total_bytes
from ledgersync.operators.joins import (
    broadcast_if_small,
    skew_join,
    null_salted_join,
    union_by_name,
)
from ledgersync.session import as_table, checkpoint

# Each iteration reuses one shuffle or broadcast for this many joins, quadrupling the path length.
_JUMPS_PER_STEP = 3


def resolve_chains(nodes: DataFrame) -> DataFrame:
    """Follow each ``(node, next)`` row to the end of its chain using pointer jumping.

    Adds ``status`` (``ends`` at a null link, ``dangling`` at an unknown node, or ``cycle``), the
    ``last`` existing node and the number of ``hops`` to it. An optional array column ``trail`` is
    concatenated along the path. ``last``, ``hops`` and ``trail`` are undefined for cycles.
    """
    initial_state = {
        "last": col("node"),
        "hops": lit(0).cast("long"),
        "status": when(isnull("next"), "ends"),
    }
    paths = nodes.withColumns(initial_state)
    is_unresolved = isnull("status")
    extended_columns = _concat_paths("trail" in nodes.columns)
    resolved_dfs: list[DataFrame] = []
    prev_n_unresolved, n_bytes = None, 0
    while True:
        n_unresolved, n_new_bytes = paths.agg(
            count_if(is_unresolved), estimate_total_bytes()
        ).first()
        # The path nearest a chain's end always resolves, so no progress means only cycles remain.
        if n_unresolved in (0, prev_n_unresolved):
            return (
                union_by_name([*resolved_dfs, paths])
                .fillna({"status": "cycle"})
                .drop("next")
            )
        prev_n_unresolved = n_unresolved
        n_bytes = n_bytes + n_new_bytes
        path_lookup = (
            union_by_name([*resolved_dfs, paths])
            .select("node", struct("*"))
            .toDF("next", "ahead")
        )
        path_lookup = broadcast_if_small(path_lookup, n_bytes)
        resolved_dfs.append(paths.filter(~is_unresolved))
        paths = paths.filter(is_unresolved)
        for _ in range(_JUMPS_PER_STEP):
            paths = null_salted_join(paths, path_lookup, "next", "node").select(
                extended_columns
            )
        paths = as_table(paths)


def _concat_paths(with_trail: bool) -> list[Column]:
    """Build the columns that extend a path with ``ahead``, the path from its ``next`` node."""
    next_status = when(isnull("ahead"), "dangling").otherwise(col("ahead.status"))
    extended_columns = {
        "node": col("node"),
        "next": col("ahead.next"),
        "last": coalesce("ahead.last", "last"),
        "hops": coalesce(col("hops") + col("ahead.hops") + 1, "hops"),
        "status": coalesce("status", next_status),
    }
    if with_trail:
        extended_columns["trail"] = coalesce(concat("trail", "ahead.trail"), "trail")
    return alias_columns(extended_columns)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for the BIGINT nodes of undirected ``(a, b)`` edges.

    The label is one of the component's nodes; nodes with only self-loops are omitted. Each
    iteration relabels every node to its minimum neighbour in a pseudo-random order and drops the
    resulting self-loops (randomised contraction, Bögeholz et al. 2020), so the graph shrinks
    geometrically and no task has to hold a node's full adjacency list.
    """
    label_mappings: list[DataFrame] = []
    edges = as_table(_normalize_edges(edges))
    while not label_mappings or not edges.isEmpty():
        # Using the same order for two iterations contracts a star graph of any size.
        mapping = _find_min_neighbours(edges, seed=len(label_mappings) // 2)
        label_mappings.append(mapping)
        edges = as_table(
            _normalize_edges(
                _relabel_nodes(_relabel_nodes(edges, "a", mapping), "b", mapping)
            )
        )
    labels = label_mappings.pop()
    for mapping in reversed(label_mappings):
        labels = _relabel_nodes(mapping, "component", labels)
    return labels


def _normalize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and deduplicate undirected edges."""
    non_loop_edges = edges.filter(col("a") != col("b"))
    return non_loop_edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to a ``component``: itself or the neighbour with the lowest seeded hash."""

    def rank(node: str) -> Column:
        """Hash the node id. The hash is a bijection on a single BIGINT, so ranks never tie."""
        return xxhash64(lit(str(seed)), node)

    min_endpoint = (
        when(rank("a") < rank("b"), col("a")).otherwise(col("b")).alias("first")
    )
    endpoints = edges.select(explode(array("a", "b")).alias("node"), min_endpoint)
    return endpoints.groupBy("node").agg(
        min_by("first", rank("first")).alias("component")
    )


def _relabel_nodes(rows: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    new_labels = mapping.select(
        col("node").alias(column), col("component").alias("_new")
    )
    joined = skew_join(rows, new_labels, column)
    return joined.withColumn(column, coalesce("_new", column)).select(rows.columns)


def assign_clusters(members: DataFrame, edges: DataFrame) -> DataFrame:
    """Cluster ``(member, node)`` rows by the connected component of their node.

    Returns ``(member, cluster_id, cluster_size)``; the id is the cluster's smallest member.
    """
    labelled = checkpoint(
        skew_join(members, connected_components(edges), "node").select(
            "member", coalesce("component", "node").alias("component")
        )
    )
    clusters = labelled.groupBy("component").agg(
        F.min("member").alias("cluster_id"), count("*").alias("cluster_size")
    )
    return skew_join(labelled, clusters, "component").drop("component")
