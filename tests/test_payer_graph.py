"""Tests for connected components and shortest paths against an in-memory breadth-first search."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import pairwise
from unittest.mock import patch

import pytest

from tests.made_up import entry, create_ledger_df
from walletgrade.operators import components, payer_graph
from walletgrade.session import create_local_dataframe

CHAIN_LENGTH = 400


def generate_graph():
    """Return the edges and source nodes of a test graph.

    The graph includes a long chain with shuffled node IDs, cycles with and without a source,
    a path ending in a cycle, and a random subgraph.
    """
    rng = random.Random(11)
    chain = [f"c{i:03d}" for i in rng.sample(range(CHAIN_LENGTH), CHAIN_LENGTH)]
    paths = [
        chain,
        [f"r{i % 8}" for i in range(9)],
        [f"s{i % 6}" for i in range(7)],
        ["l0", "l1", "l2", "l3", "l4", "l2"],
        ["tb", "t1", "t2", "t3", "ta"],
    ]
    random_edges = [tuple(f"x{i}" for i in rng.sample(range(30), 2)) for _ in range(40)]
    edges = [edge for path in paths for edge in pairwise(path)] + random_edges
    return edges, [chain[7], "s2", "l0", "ta", "tb", "x1", "x2", "unlinked"]


LINKS, SOURCES = generate_graph()
NEIGHBOURS = defaultdict(set)
for one, other in LINKS:
    NEIGHBOURS[one].add(other)
    NEIGHBOURS[other].add(one)


def distances_from(start):
    distances, queue = {start: 0}, [start]
    for address in queue:
        for neighbour in NEIGHBOURS.get(address, set()) - distances.keys():
            distances[neighbour] = distances[address] + 1
            queue.append(neighbour)
    return distances


@pytest.fixture(scope="module")
def links(spark):
    rows = [entry(n, a, payer=b, action_type="repay") for n, (a, b) in enumerate(LINKS)]
    return payer_graph.payer_links(create_ledger_df(spark, rows))


@pytest.fixture
def passes():
    with patch.object(payer_graph, "stage", wraps=payer_graph.stage) as stage_spy:
        with patch.object(components, "stage", stage_spy):
            yield stage_spy


def test_connected_components_converge_in_far_fewer_passes_than_diameter(
    spark, links, passes
):
    scores_df = create_local_dataframe(
        spark, [("r1", 40), ("r5", 12), ("alone", 1)], "wallet string, score long"
    )
    clusters_df = payer_graph.describe_clusters(
        components.find_connected_components(links), scores_df
    )

    expected_clusters = {address: distances_from(address) for address in NEIGHBOURS}
    assert sorted(clusters_df.collect()) == [
        (address, min(members), len(members), 12 if "r5" in members else None)
        for address, members in sorted(expected_clusters.items())
    ]
    assert passes.call_count < CHAIN_LENGTH / 10


def test_shortest_paths_converge_in_few_passes_on_long_chains(spark, links, passes):
    distances_df = payer_graph.nearest_sources(
        links, create_local_dataframe(spark, zip(SOURCES), "wallet string")
    )

    candidates = defaultdict(list)
    for source in SOURCES:
        for address, hops in distances_from(source).items():
            candidates[address].append((hops, source))
    assert sorted(distances_df.collect()) == [
        (address, *min(candidates[address], default=(None, None)))
        for address in sorted(NEIGHBOURS)
    ]
    assert passes.call_count < CHAIN_LENGTH / 10


def test_shortest_paths_converge_in_few_passes_on_chain_with_leaf_nodes(spark, passes):
    chain = [f"c{i}" for i in random.Random(1).sample(range(1001), 1001)]
    edges = [*pairwise(chain), *((address, f"leaf {address}") for address in chain)]
    rows = [entry(n, a, payer=b, action_type="repay") for n, (a, b) in enumerate(edges)]
    edges_df = payer_graph.payer_links(create_ledger_df(spark, rows))
    distances_df = payer_graph.nearest_sources(
        edges_df, create_local_dataframe(spark, [(chain[0],)], "wallet string")
    )
    assert sorted(distances_df.collect()) == sorted(
        (node, hops + extra_hops, chain[0])
        for hops, address in enumerate(chain)
        for extra_hops, node in enumerate([address, f"leaf {address}"])
    )
    assert passes.call_count < 30
