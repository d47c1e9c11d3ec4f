"""Tests for graph algorithms on difficult topologies: long chains, hubs and cycles."""

import random

import pytest

from grantlake.algorithms.components import connected_components
from grantlake.algorithms.graph import page_rank, shortest_distances
from tests.support import brute_force
from tests.support.compare import assert_same_rows
from tests.support.frames import create_df

pytestmark = pytest.mark.usefixtures("spark")


def test_connected_components_merge_across_small_edge_chunks():
    rng = random.Random(0)
    edges = [(f"chain{n}", f"chain{n + 1}") for n in range(400)]
    edges += [("hub", f"spoke{n}") for n in range(400)] + [("alone", "alone")]
    edges += [(f"n{rng.randrange(300)}", f"n{rng.randrange(300)}") for _ in range(150)]

    labels = connected_components(
        create_df("a string, b string", edges * 2), chunk_edges=50
    ).collect()

    components = brute_force.group_by_key(
        (row.component, row.node) for row in labels
    ).values()
    assert sorted(map(sorted, components)) == sorted(
        map(sorted, brute_force.components(edges))
    )


@pytest.mark.parametrize("iterations", [0, 7])
def test_page_rank_matches_reference_with_hub_cycles_and_dangling_nodes(iterations):
    rng = random.Random(0)
    nodes = range(400)
    edges = {(0, n) for n in range(1, 300)} | {(n, 0) for n in range(1, 150)}
    edges |= {(rng.randrange(350), rng.randrange(350)) for _ in range(300)}

    scores_df = page_rank(
        create_df("node int", zip(nodes)),
        create_df("node int, target int", edges),
        iterations,
    )

    assert_same_rows(scores_df, brute_force.page_rank(nodes, edges, iterations).items())


def test_shorter_path_with_more_hops_updates_downstream_distances():
    detour_edges = [(n, n + 1, 0) for n in range(100, 112)] + [(0, 100, 1), (112, 1, 0)]
    cycle_edges = [(0, 1, 5), (1, 2, 1), (2, 3, 1), (3, 1, 1)]
    hub_edges = [(3, n, 1) for n in range(200, 500)]
    edges_df = create_df(
        "node int, target int, length int",
        [*detour_edges, *cycle_edges, *hub_edges, (9, 0, 1)],
    )

    distances_df = shortest_distances(
        create_df("list string, node int", [("a", 0), ("b", 200)]), edges_df, "list"
    )

    expected = (
        {0: 0, 1: 1, 2: 2, 3: 3}
        | dict.fromkeys(range(100, 113), 1)
        | dict.fromkeys(range(200, 500), 4)
    )
    assert_same_rows(
        distances_df, [("b", 200, 0), *(("a", *entry) for entry in expected.items())]
    )
