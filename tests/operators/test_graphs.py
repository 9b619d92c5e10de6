"""Tests for root resolution and connected components on graphs of arbitrary depth and size."""

import random

import pytest

from rowtide.operators import graphs
from tests.support.builders import frame
from tests.support.results import collect_sorted_rows


def test_resolves_roots_and_detects_orphans_and_cycles(spark, monkeypatch):
    monkeypatch.setattr(graphs, "SHORT_PATH", 8)
    rooted = [(0, None), *((node, node - 1) for node in range(1, 40))]
    orphaned = [(100, 99), (101, 100)]
    cyclic = [(200, 200), (300, 301), (301, 302), (302, 300), (303, 300)]
    edges_df = frame(spark, "node int, parent int", *rooted, *orphaned, *cyclic)
    resolved = {
        row.node: row for row in graphs.resolve_roots_with_paths(edges_df).collect()
    }
    assert len(resolved) == len(rooted + orphaned + cyclic)
    for node, _ in rooted:
        result = resolved[node]
        assert (result.status, result.top, result.hops, result.path) == (
            "rooted",
            0,
            node,
            [*range(node + 1)],
        )
    assert (resolved[101].status, resolved[101].top, resolved[101].hops) == (
        "orphan",
        99,
        2,
    )
    assert {resolved[node].status for node, _ in cyclic} == {"loop"}


def test_resolve_roots_handles_empty_input(spark):
    assert graphs.resolve_roots(frame(spark, "node int, parent int")).isEmpty()


@pytest.mark.parametrize("task_edges", [6, 1000])
def test_randomly_ordered_path_forms_single_component(spark, monkeypatch, task_edges):
    monkeypatch.setattr(graphs, "TASK_EDGES", task_edges)
    base = 2**60
    path = random.Random(2).sample(range(base, base + 40), 40)
    edges = [(0, *sorted(pair)) for pair in zip(path, path[1:])] + [
        (1, -5, 7),
        (1, -5, 7),
    ]
    components_df = graphs.find_connected_components(
        frame(spark, "scope bigint, low bigint, high bigint", *edges)
    )
    assert collect_sorted_rows(components_df) == sorted(
        [(7, -5), *((n, base) for n in path if n != base)], key=repr
    )
