"""Tests comparing graph algorithms with brute force on graphs where hop-by-hop traversal scales poorly."""

from collections import Counter, defaultdict
from random import Random

import pytest
from pyspark.sql import functions as F

from runledger.operators import graphs
from tests.support import make_df, collect_sorted

EDGE_SCHEMA = "node INT, parent INT"


@pytest.fixture
def passes(spark, monkeypatch) -> list[int]:
    """Record the number of rows written by each pass of a graph algorithm."""
    row_counts, write_table = [], graphs.write_table

    def write_table_spy(df, path, *partition_by):
        write_table(df, path, *partition_by)
        row_counts.append(spark.read.parquet(path).count())

    monkeypatch.setattr(graphs, "write_table", write_table_spy)
    return row_counts


def shortest_path_lengths(
    source: int, neighbours: dict[int, set[int]]
) -> dict[int, int]:
    distances, queue = {source: 0}, [source]
    for node in queue:
        for neighbour in neighbours[node] - distances.keys():
            distances[neighbour] = distances[node] + 1
            queue.append(neighbour)
    return distances


def test_find_roots_converges_in_few_passes_on_long_chain_and_star(spark, passes):
    chain = [(node, node - 1) for node in range(1, 500)]
    star = [(node, 1000) for node in range(1001, 1400)]
    roots = graphs.find_roots(make_df(spark, EDGE_SCHEMA, chain + star))
    assert collect_sorted(roots) == [(node, 0, node) for node, _ in chain] + [
        (node, 1000, 1) for node, _ in star
    ]
    assert len(passes) == 5 and passes[0] == 898 and max(passes[1:]) < 500


def test_connected_components_match_bfs(spark):
    rng = Random(1)
    edges = (
        [(node, node - 1) for node in range(1, 200)]
        + [(node, 300) for node in range(300, 600)]
        + [(7, None)]
    )
    edges += [
        (rng.randrange(1000, 1300), rng.randrange(1300, 1600)) for _ in range(300)
    ] * 2 + [(5000, 5000)]
    neighbours = defaultdict(set)
    for node, parent in edges:
        if parent not in (None, node):
            neighbours[node].add(parent)
            neighbours[parent].add(node)

    actual = defaultdict(set)
    for node, component in collect_sorted(
        graphs.connected_components(make_df(spark, EDGE_SCHEMA, edges))
    ):
        assert node not in actual[component]
        actual[component].add(node)
    assert set(map(frozenset, actual.values())) == {
        frozenset(shortest_path_lengths(node, neighbours)) for node in list(neighbours)
    }


def test_longest_paths_in_dag_with_diamonds_and_long_chain(spark, passes):
    rng = Random(2)
    parents = {
        node: rng.sample(range(node), k=min(node, rng.choice([0, 1, 2, 3])))
        for node in range(30)
    }
    parents |= {node: [node - 1] for node in range(30, 330)}
    weights = {node: rng.randrange(100) for node in parents}
    expected = {}
    for node in parents:
        expected[node] = weights[node] + max(
            (expected[parent] for parent in parents[node]), default=0
        )

    edges = [
        (node, parent, weights[node])
        for node in parents
        for parent in parents[node] or [None]
    ]
    actual = graphs.best_paths(
        make_df(spark, f"{EDGE_SCHEMA}, value INT", edges),
        lambda acc, weight: acc + weight,
        F.max,
    )
    assert collect_sorted(actual) == sorted(expected.items())
    assert len(passes) <= 15


def test_best_paths_excludes_resolved_workflows_from_later_passes(spark, passes):
    shallow = [(node, node - 1 if node % 2 else None, 1) for node in range(1000, 3000)]
    deep = [(0, None, 1), (1, None, 1)] + [
        (node, node // 2 * 2 - offset, 1) for node in range(2, 14) for offset in (1, 2)
    ]
    edges = make_df(spark, f"{EDGE_SCHEMA}, value INT", shallow + deep)
    actual = dict(
        collect_sorted(
            graphs.best_paths(edges, lambda acc, weight: acc + weight, F.max)
        )
    )
    assert (actual[13], actual[2999], len(actual)) == (7, 2, 2014)
    assert (
        len(passes) > 4
        and passes == sorted(passes, reverse=True)
        and passes[2] < len(deep)
    )


def test_descendant_counts_with_cycles_and_more_sources_than_bitmask_width(spark):
    rng = Random(3)
    edges = [(rng.randrange(200), rng.randrange(200)) for _ in range(900)]
    edges += [(rng.randrange(200, 500), rng.randrange(200)) for _ in range(400)]
    children = defaultdict(set)
    for node, parent in edges:
        children[parent].add(node)
    expected = Counter(
        (node, hops)
        for node in range(200)
        for hops in shortest_path_lengths(node, children).values()
        if hops
    )
    actual = collect_sorted(
        graphs.descendant_counts(make_df(spark, EDGE_SCHEMA, edges))
    )
    assert actual == sorted(
        (node, hops, count) for (node, hops), count in expected.items()
    )


def test_descendant_counts_prunes_visited_set_to_revisitable_nodes(spark, monkeypatch):
    visited_counts = []

    def key_filter_spy(visited):
        visited_counts.append(visited.count())
        return visited

    monkeypatch.setattr(graphs, "key_filter", lambda keys: key_filter_spy)
    cycle = [(node, (node + 1) % 5) for node in range(5)]
    actual = collect_sorted(
        graphs.descendant_counts(make_df(spark, EDGE_SCHEMA, cycle))
    )
    assert actual == [(node, hops, 1) for node in range(5) for hops in range(1, 5)]
    assert visited_counts == [len(cycle)] * 5
