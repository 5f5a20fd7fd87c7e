import random

import pytest

from tests.builders import make_df
from tests.support import LARGE_DATA_CONF, rows, settings
from threatlens.operators.graph import connected_components, compute_hop_distances


def bfs_distances(groups, source_nodes):
    distances = dict.fromkeys(source_nodes, 0)
    for depth in range(1, len(groups) + 1):
        reached_groups = [
            group for group in groups if not distances.keys().isdisjoint(group)
        ]
        distances = {
            **{node: depth for group in reached_groups for node in group},
            **distances,
        }
    return distances


def test_components_of_chain_star_and_random_graph_with_small_partitions(spark):
    rng = random.Random(3)
    edges = [(i, i + 1) for i in range(150)]
    edges += [(i, 1_000) for i in range(1_001, 1_200)]
    edges += [
        (rng.randrange(2_000, 2_120), rng.randrange(2_000, 2_120)) for _ in range(70)
    ]
    edges += [(3_000, 3_000), (3_001, 3_002), (3_002, 3_001), (3_001, 3_002)]
    expected = set()
    unvisited = {node for edge in edges for node in edge}
    while unvisited:
        component = frozenset(bfs_distances(edges, [min(unvisited)]))
        expected.add(component)
        unvisited -= component

    with settings(spark, LARGE_DATA_CONF):
        node_labels = rows(
            connected_components(make_df(spark, "node long, hub long", edges), 8)
        )
    components = {
        label: frozenset(n for n, node_label in node_labels if node_label == label)
        for _, label in node_labels
    }
    assert set(components.values()) == expected
    assert all(label in component for label, component in components.items())


def test_empty_graph_has_no_components(spark):
    assert (
        connected_components(make_df(spark, "node string, hub string", [])).count() == 0
    )


@pytest.mark.parametrize(
    "max_broadcast_rows", [10**6, 0], ids=["broadcast", "shuffled"]
)
def test_hop_distances_match_bfs_reference(spark, monkeypatch, max_broadcast_rows):
    monkeypatch.setattr("threatlens.operators.graph._MAX_UNION_WIDTH", 3)
    rng = random.Random(5)
    groups = [set(rng.sample(range(90), rng.randint(1, 3))) for _ in range(60)]
    groups.append(set(range(30, 60)))
    memberships = [
        (node, group_id) for group_id, group in enumerate(groups) for node in group
    ]
    source_nodes = [1, 2, 2, 999]
    expected = bfs_distances(groups, source_nodes)
    assert max(expected.values()) >= 3

    distances_df = compute_hop_distances(
        make_df(spark, "node int, group int", memberships),
        make_df(spark, "node int", [(node,) for node in source_nodes]),
        max_broadcast_rows,
    )
    assert rows(distances_df) == set(expected.items())
