import math
import random
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest

from cabcompass.operators.graph import (
    connected_components,
    shortest_paths,
    weighted_pagerank,
)
from cabcompass.operators.hotspots import find_hotspots
from cabcompass.plans.routes import compute_fastest_paths
from cabcompass.schemas import ROUTE_CALL_SCHEMA
from tests.builders import at, make_df, response, collect_sorted_rows


def test_shortest_paths_match_floyd_warshall(spark):
    rng, nodes = random.Random(0), range(40)
    costs = {
        (rng.choice(nodes[:25]), rng.choice(nodes[:25])): rng.randrange(4)
        for _ in range(60)
    }
    costs |= dict.fromkeys(pairwise(nodes[20:]), 1)
    shortest = {pair: (cost, 1) for pair, cost in costs.items()}
    for via, a, b in product(nodes, repeat=3):
        if (a, via) in shortest and (via, b) in shortest:
            candidate = tuple(map(sum, zip(shortest[a, via], shortest[via, b])))
            shortest[a, b] = min(candidate, shortest.get((a, b), candidate))
    edges = make_df(
        spark,
        "source int, target int, cost int",
        [(*pair, cost) for pair, cost in costs.items()],
    )
    assert collect_sorted_rows(shortest_paths(edges)) == sorted(
        (a, b, *path) for (a, b), path in shortest.items() if a != b
    )


def test_fastest_paths_use_latest_successful_call_per_pair(spark):
    early, late = at("2023-01-01"), at("2023-01-02")
    calls = [
        (9, early, "A", "B", response("1 min")),
        (1, late, "A", "B", response("9 mins")),
        (2, late, "A", "B", response("5 mins")),
        (3, late, "A", "B", None),
        (4, early, "B", "C", response("7 mins")),
        (4, early, "B", "C", response("7 mins")),
        (5, early, "A", "C", response("1 day")),
        (6, early, "C", "C", response("1 min")),
        (7, early, "C", None, response("1 min")),
        (8, early, "C", "D", response("1 min")),
    ]
    assert collect_sorted_rows(
        compute_fastest_paths(make_df(spark, ROUTE_CALL_SCHEMA, calls))
    ) == [
        ("A", "B", 5, 1, 5),
        ("A", "C", 12, 2, 1440),
        ("A", "D", 13, 3, None),
        ("B", "C", 7, 1, 7),
        ("B", "D", 8, 2, None),
        ("C", "D", 1, 1, 1),
    ]


def test_pagerank_matches_stationary_distribution(spark):
    """The graph has a dangling node, an absorbing self-loop and a cycle, all of which slow convergence."""
    edges = [(0, 1, 3), (0, 2, 1), (0, 3, 1), (2, 2, 5), (3, 4, 1), (4, 3, 2)]
    adjacency = np.zeros((5, 5))
    for source, target, weight in edges:
        adjacency[source, target] = weight
    transition_matrix = np.array(
        [
            0.85 * row / row.sum() + 0.03 if row.any() else np.full(5, 0.2)
            for row in adjacency
        ]
    )
    expected = np.linalg.matrix_power(transition_matrix, 1000)[0]
    ranks = weighted_pagerank(
        make_df(spark, "source int, target int, weight int", edges), 0.85
    )
    assert [rank for _, rank in collect_sorted_rows(ranks)] == pytest.approx(
        expected, abs=1e-11
    )


def test_components_span_long_chains(spark, as_if_large):
    rng = random.Random(1)
    chains = [list(range(100, 140)), rng.sample(range(60), 60), [70, 71]]
    edges = [
        *(edge for chain in chains for edge in pairwise(chain)),
        (71, 70),
        (80, 80),
    ]
    components = connected_components(make_df(spark, "source int, target int", edges))
    assert collect_sorted_rows(components) == sorted(
        (node, min(chain)) for chain in chains for node in chain if node != min(chain)
    )


def test_hotspots_match_flood_fill(spark):
    rng = random.Random(2)
    points = [(rng.uniform(-2.5, 2.5), rng.uniform(-2.5, 2.5)) for _ in range(900)]
    counts = Counter((math.floor(x * 4), math.floor(y * 4)) for x, y in points)
    unvisited = {
        cell
        for cell, trip_count in counts.items()
        if trip_count * len(counts) >= len(points)
    }
    expected = []
    while unvisited:
        component = [min(unvisited)]
        unvisited.remove(component[0])
        for x, y in component:
            neighbors = unvisited & set(
                product(range(x - 1, x + 2), range(y - 1, y + 2))
            )
            unvisited -= neighbors
            component += neighbors
        expected += [
            (
                *cell,
                counts[cell],
                *component[0],
                len(component),
                sum(map(counts.get, component)),
            )
            for cell in component
        ]
    assert collect_sorted_rows(
        find_hotspots(make_df(spark, "x double, y double", points), "x", "y", 4)
    ) == sorted(expected)
