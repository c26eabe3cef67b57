"""Test chain resolution and connected components against sequential graph traversal."""

import random

from pyspark.sql.functions import array, col

from ledgersync.operators.graphs import (
    connected_components,
    assign_clusters,
    resolve_chains,
)
from tests.support import (
    assert_rows,
    index_by_key,
    reference_connected_components,
    make_df,
)


def test_resolve_chains_detects_terminated_dangling_and_cyclic_chains(at_any_size):
    rng = random.Random(1)
    successors = {n: rng.choice([None, *[rng.randrange(330)] * 9]) for n in range(300)}
    successors |= {n: n + 1 for n in range(1000, 1150)} | {1150: None}
    successors |= {n: 2000 + (n + 1) % 16 for n in range(2000, 2030)} | {3000: 3000}
    nodes = make_df("node long, next long", successors.items()).withColumn(
        "trail", array("node")
    )
    chains = index_by_key(resolve_chains(nodes), "node")
    assert chains.keys() == successors.keys()
    for node, chain in chains.items():
        path = [node]
        while (
            next_node := successors[path[-1]]
        ) in successors and next_node not in path:
            path.append(next_node)
        if next_node in path:
            assert chain.status == "cycle"
        else:
            assert chain.status == ("ends" if next_node is None else "dangling")
            assert (chain.trail, chain.last, chain.hops) == (
                path,
                path[-1],
                len(path) - 1,
            )


def test_assign_clusters_handles_chains_and_high_degree_nodes(at_any_size):
    rng = random.Random(2)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(140)] + [
        (799, 799)
    ]
    edges += [(n, n + 1) for n in range(300, 450)] + [(n, 750) for n in range(500, 750)]
    members = make_df("member long, node long", [(n, n) for n in range(800)])
    clusters = assign_clusters(members, make_df("a long, b long", edges))
    groups = reference_connected_components(range(800), edges)
    expected = [
        (member, min(group), len(group)) for group in groups for member in group
    ]
    assert_rows(clusters, "member cluster_id cluster_size", expected)


def test_long_chain_forms_single_component(spark):
    chain = spark.range(100_000).select(
        col("id").alias("a"), (col("id") + 1).alias("b")
    )
    assert_rows(
        connected_components(chain).groupBy("component").count(), "count", [(100_001,)]
    )
