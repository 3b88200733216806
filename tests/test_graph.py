"""Test chain traversal, connected components and cycle detection on adversarial graphs."""

import random
from collections import defaultdict

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support.brute_force import find_reachable
from tests.support.tables import row_multiset
from tieout.graph.chains import follow_chains
from tieout.graph.components import connected_components
from tieout.graph.rings import find_cycles
from tieout.graph.search import find_cycle_members
from tieout.settings import EDGES_PER_TASK


def path(first, last):
    return [(node, node + 1) for node in range(first, last)]


def cycle_edges(first, last):
    return [*path(first, last), (last, first)]


def make_df(spark, rows, *columns):
    return spark.createDataFrame(pa.table(dict(zip(columns, map(list, zip(*rows))))))


def build_adjacency(edges):
    adjacency = defaultdict(set)
    for source, target in edges:
        adjacency[source].add(target)
    return adjacency


def group_nodes_by_label(node_labels):
    return set(
        map(
            frozenset,
            build_adjacency((label, node) for node, label in node_labels).values(),
        )
    )


def brute_force_cycles(edges):
    adjacency = build_adjacency(edges)
    reachable = {node: find_reachable(node, adjacency) for node in adjacency}
    components = (
        {n for n in descendants if node in reachable.get(n, ())}
        for node, descendants in reachable.items()
    )
    return {frozenset(component) for component in components if len(component) > 1}


def test_follow_chains_resolves_long_chains_and_returns_null_for_cycles(spark):
    non_terminating_edges = [
        *cycle_edges(2000, 2063),
        *path(3000, 3040),
        (3040, 2005),
        *cycle_edges(4000, 4001),
    ]
    steps = [
        (node, next_node, None)
        for node, next_node in path(0, 1000) + non_terminating_edges
    ]
    steps += [(1000, None, "top"), (5000, 0, "alone")]
    chain_ends = follow_chains(make_df(spark, steps, "node", "next", "ending"))
    assert row_multiset(
        chain_ends.select("node", "ending", "end_node", "hops")
    ) == row_multiset(
        [(node, "top", 1000, 1000 - node) for node in range(1001)]
        + [(node, None, None, None) for node, _ in non_terminating_edges]
        + [(5000, "alone", 5000, 0)]
    )


@pytest.mark.parametrize("session", ["spark", "large_spark"])
def test_connected_components_on_long_path_star_and_random_edges(request, session):
    rng = random.Random(0)
    edges = path(0, 300) + [(leaf, 1000) for leaf in range(1001, 1300)]
    edges += [tuple(rng.sample(range(2000, 2300), 2)) for _ in range(200)]
    adjacency = build_adjacency(edges + [edge[::-1] for edge in edges])
    spark = request.getfixturevalue(session)
    labels = connected_components(make_df(spark, edges, "a", "b")).collect()
    assert len(labels) == len(adjacency)
    assert group_nodes_by_label(labels) == {
        frozenset(find_reachable(node, adjacency)) for node in adjacency
    }


@pytest.mark.parametrize(
    "edges_per_task", [20, 10_000], ids=["cut by joins", "within tasks"]
)
def test_find_cycles_excludes_inbound_outbound_and_connecting_paths(
    spark, edges_per_task
):
    session = spark.newSession()
    session.conf.set(EDGES_PER_TASK.key, edges_per_task)
    figure_of_eight = [*cycle_edges(100, 103), *cycle_edges(103, 105)]
    edges = (
        cycle_edges(0, 60)
        + path(60, 100)
        + figure_of_eight
        + cycle_edges(200, 201)
        + [(300, 300)]
    )
    edges += [(leaf, 7) for leaf in range(400, 450)] + [(105, 500), (500, 501)]

    members = (
        find_cycles(make_df(session, edges, "source", "target"))
        .select("node", "ring")
        .collect()
    )
    assert len(members) == 61 + 6 + 2
    assert group_nodes_by_label(members) == brute_force_cycles(edges)


@settings(max_examples=300, derandomize=True, database=None)
@given(st.lists(st.tuples(st.integers(0, 12), st.integers(0, 12))))
def test_local_cycle_search_matches_brute_force(edges):
    assert group_nodes_by_label(find_cycle_members(edges)) == brute_force_cycles(edges)
