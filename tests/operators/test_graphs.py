import itertools
import random

import pytest

from lectern.operators.chains import find_roots, walk_chains
from lectern.operators.communities import find_communities
from lectern.operators.components import connected_components
from lectern.operators.paths import find_nearest_origins
from tests.comparing import collect_sorted_rows


def create_edges_df(spark, edges):
    return spark.createDataFrame(edges, "source string, target string")


def group_nodes_by_label(labels_df):
    groups = {}
    for row in labels_df.collect():
        groups.setdefault(row.component, []).append(row.node)
    return sorted(sorted(nodes) for nodes in groups.values())


def test_finds_connected_components_spanning_partitions(spark, as_on_a_cluster):
    path = [f"p{i}" for i in range(300)]
    star = [f"s{i}" for i in range(100)]
    edges = [*itertools.pairwise(path), *((star[0], node) for node in star)]
    edges += [("z\0a", "z\0a"), ("z\0b", "")]
    random.Random(1).shuffle(edges)
    expected = sorted([sorted(path), sorted(star), ["z\0a"], ["", "z\0b"]])
    assert (
        group_nodes_by_label(connected_components(create_edges_df(spark, edges)))
        == expected
    )


@pytest.mark.parametrize("long_chain", [1000, 3])
def test_chain_traversal_stops_at_missing_link_or_cycle(spark, long_chain):
    tokens = ["", *(f"t{i}" for i in range(1, 17))]
    chains = {
        "complete": list(itertools.pairwise([*tokens, None])),
        "loop": list(itertools.pairwise([*tokens[:8], "t3"])),
        "gap": [("", "t1"), ("t1", "t2"), ("t3", "t4"), ("t4", "t1")],
        "no start": [("t1", "t2"), ("t2", "t3"), ("t3", "t1")],
        "single": [("", None)],
    }
    expected_lengths = {"complete": 17, "loop": 8, "gap": 2, "no start": 0, "single": 1}
    links_df = spark.createDataFrame(
        [(name, *link) for name, chain in chains.items() for link in chain],
        "chain string, token string, next_token string",
    )
    result_df = walk_chains(links_df, ["chain"], long_chain).select(
        "chain", "step", "token"
    )
    assert collect_sorted_rows(result_df) == sorted(
        (name, step, tokens[step])
        for name, count in expected_lengths.items()
        for step in range(count)
    )


def test_find_roots_follows_parent_pointers(spark):
    parent_pointers = [(node, max(node - 1, 0)) for node in range(40)] + [(99, 99)]
    roots_df = find_roots(
        spark.createDataFrame(parent_pointers, "node int, parent int")
    )
    assert collect_sorted_rows(roots_df) == [(node, 0, node) for node in range(40)] + [
        (99, 99, 0)
    ]


@pytest.mark.parametrize("length, spare_shortcuts", [(400, 1_000_000), (24, 0)])
def test_nearest_origins_match_bfs_on_deep_graph(spark, length, spare_shortcuts):
    rng = random.Random(2)
    edges = [
        (f"{prefix}{n}", f"{prefix}{n + 1}") for prefix in "xyz" for n in range(length)
    ]
    for n in range(9, length, 7):
        edges.append((f"{rng.choice('yz')}{n}", f"{rng.choice('xyz')}{n + 2}"))
    edges += [(f"x{length}", "x1"), ("upstream", "x0")]
    origins = [("x0", "B"), ("y0", "A"), ("z0", "C")]

    expected, frontier = {}, origins
    for hops in range(length + 1):
        level = dict(
            sorted((pair for pair in frontier if pair[0] not in expected), reverse=True)
        )
        expected |= {node: (node, origin, hops) for node, origin in level.items()}
        frontier = [
            (target, level[source]) for source, target in edges if source in level
        ]
    origins_df = spark.createDataFrame(origins, "node string, origin string")
    result_df = find_nearest_origins(
        create_edges_df(spark, edges), origins_df, spare_shortcuts
    )
    assert collect_sorted_rows(result_df) == sorted(expected.values())


def test_detects_communities_in_ring_of_cliques_without_hints(spark):
    cliques = [[f"{prefix}{i}" for i in range(8)] for prefix in "abcde"]
    edges = [pair for clique in cliques for pair in itertools.combinations(clique, 2)]
    edges += [
        (clique[0], next_clique[1])
        for clique, next_clique in itertools.pairwise([*cliques, cliques[0]])
    ]
    assert (
        group_nodes_by_label(find_communities(create_edges_df(spark, edges))) == cliques
    )
