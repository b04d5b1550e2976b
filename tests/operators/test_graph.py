"""Test graph operators against breadth-first search on a long chain, a cycle, a hub and random edges."""

import random
from collections import Counter, defaultdict

import pytest

from lotloom.operators import graph
from tests.building import bag, table

SCHEMA = "source string, target string"


def make_sample_edges(chain_length):
    rng = random.Random(6)
    edges = {(f"chain{n:03d}", f"chain{n + 1:03d}") for n in range(chain_length)}
    edges |= {(f"circle{n}", f"circle{(n + 1) % 5}") for n in range(5)}
    edges |= {("hub", f"spoke{n}") for n in range(60)}
    edges |= {(f"n{rng.randrange(60)}", f"n{rng.randrange(60)}") for _ in range(55)}
    return sorted((source, target) for source, target in edges if source != target)


def distances(edges, start):
    adjacency = defaultdict(list)
    for source, target in edges:
        adjacency[source].append(target)
    hops_by_node, queue = {start: 0}, [start]
    for node in queue:
        for target in adjacency[node]:
            if target not in hops_by_node:
                hops_by_node[target] = hops_by_node[node] + 1
                queue.append(target)
    return hops_by_node


def test_connected_components_are_complete_with_small_arrow_batches(spark):
    session = spark.newSession()
    edges = make_sample_edges(chain_length=300)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 2)
    members = defaultdict(set)
    for node, component in graph.connected_components(
        table(session, SCHEMA, edges)
    ).collect():
        members[component].add(node)

    undirected_edges = edges + [(target, source) for source, target in edges]
    assert sum(map(len, members.values())) == len(
        {node for edge in edges for node in edge}
    )
    assert all(
        nodes == set(distances(undirected_edges, component))
        for component, nodes in members.items()
    )


def test_shortest_paths_return_each_reachable_pair_once_in_sparse_and_dense_subgraphs(
    spark,
):
    edges = make_sample_edges(chain_length=33) + [
        (f"spoke{n}", "hub") for n in range(30)
    ]
    expected = {
        (start, node, hops)
        for start, _ in edges
        for node, hops in distances(edges, start).items()
        if hops
    }
    assert bag(graph.shortest_paths(table(spark, SCHEMA, edges))) == Counter(expected)


@pytest.mark.parametrize(
    ("chain_length", "hub_feeders"),
    [(120, 0), (20, 40)],
    ids=["leaping", "held back by a hub"],
)
def test_finds_nearest_seed_and_breaks_ties_by_smallest_seed(
    spark, chain_length, hub_feeders
):
    edges = make_sample_edges(chain_length) + [
        (f"feeder{n}", "hub") for n in range(hub_feeders)
    ]
    edges += [
        (f"chain{n:03d}", f"chain{n + offset:03d}")
        for n, offset in [(4, 12), (19, -7), (17, 3)]
    ]
    seeds = [
        ("chain000", "a"),
        ("chain009", "z"),
        ("circle1", "y"),
        ("circle1", "x"),
        ("hub", "h"),
        ("alone", "s"),
    ]
    seeds += [(f"n{n}", f"seed{n % 4}") for n in range(0, 60, 7)]
    candidates_by_node = defaultdict(list)
    for start, seed in seeds:
        for node, hops in distances(edges, start).items():
            candidates_by_node[node].append((hops, seed))
    result = graph.find_nearest_seeds(
        table(spark, SCHEMA, edges), table(spark, "node string, seed string", seeds)
    )
    assert bag(result, "node", "hops", "seed") == Counter(
        (node, *min(candidates)) for node, candidates in candidates_by_node.items()
    )
