"""Tests comparing median, ranking and graph traversal operators with brute-force implementations."""

import random
import statistics
from collections import Counter, defaultdict

import pytest

from haulbook.operators import graphs, groups
from haulbook.operators.medians import exact_medians
from tests.builders import make_df
from tests.comparisons import sort_rows, collect_sorted_rows

EDGES_SCHEMA = "source int, target int"


@pytest.mark.parametrize(
    "bracket_rows", [1_000_000, 0], ids=["one narrowing", "several narrowings"]
)
def test_medians_are_exact(spark, bracket_rows):
    rng = random.Random(1)
    samples = {
        "large even": [rng.lognormvariate(0, 2) for _ in range(60_000)],
        "large odd": [rng.gauss(0, 1) for _ in range(20_001)],
        "mostly tied": [1.0] * 30_000 + [rng.random() * 2 for _ in range(500)],
        "two far halves": [-5.0] * 4000 + [9.0] * 4000,
        "middle beside a tie": [0.0] * 3000
        + [float(number) for number in range(1, 3001)],
        None: [4.0, 1.0],
        **{
            f"size {size}": [float(rng.randrange(size)) for _ in range(size)]
            for size in (1, 2, 3, 999, 1000, 1001)
        },
    }
    rows = [(key, value) for key, values in samples.items() for value in values] + [
        ("size 1", None),
        ("void", None),
    ]
    rng.shuffle(rows)
    medians_df = exact_medians(
        make_df(spark, "key string, value double", rows),
        ["key"],
        "value",
        "median",
        bracket_rows,
    )
    assert dict(collect_sorted_rows(medians_df)) == {
        key: statistics.median(values) for key, values in samples.items()
    }


def test_top_n_per_group_matches_full_sort(spark):
    rng = random.Random(2)
    rows = [
        (rng.choice(["hot"] * 50 + ["rare", None]), number)
        for number in rng.sample(range(10**6), 3000)
    ]
    rows.append(("single", 5))
    group_sizes = Counter(key for key, _ in rows)
    expected = [
        (key, number, rank, size)
        for key, size in group_sizes.items()
        for rank, number in enumerate(
            sorted(number for row_key, number in rows if row_key == key)[:7], start=1
        )
    ]
    top_n_df = groups.top_n_per_group(
        make_df(spark, "key string, number int", rows),
        ["key"],
        ["number"],
        7,
        "rank",
        "size",
    )
    assert collect_sorted_rows(top_n_df) == sort_rows(expected)


def test_repeat_rows_handles_chunk_boundaries(spark):
    counts = {
        "none": 0,
        "one": 1,
        "chunk": groups.REPEAT_CHUNK_SIZE,
        None: 2 * groups.REPEAT_CHUNK_SIZE + 1,
    }
    repeated_df = groups.repeat_rows(
        make_df(spark, "key string, times long", counts.items()), "times"
    )
    assert Counter(row.key for row in repeated_df.collect()) == +Counter(counts)


def test_latest_per_key_preserves_nulls(spark):
    df = make_df(
        spark,
        "value string, key string, at int",
        [("old", None, 1), (None, None, 2), (None, None, 2)],
    )
    assert collect_sorted_rows(groups.latest_per_key(df, ["key"], "at")) == [
        (None, None, 2)
    ]


def bfs_distances(edges: list[tuple[int, int]]) -> dict[tuple[int, int], int]:
    successors = defaultdict(set)
    for source, target in edges:
        successors[source].add(target)
    hops = {}
    for start in list(successors):
        frontier, distance = successors[start], 1
        while frontier:
            hops.update({(start, node): distance for node in frontier})
            frontier = {
                neighbor
                for node in frontier
                for neighbor in successors[node]
                if (start, neighbor) not in hops
            }
            distance += 1
    return hops


def make_edge_case_graph() -> list[tuple[int, int]]:
    """Build a graph with a long chain of shuffled node IDs, a cycle, a self-loop, a duplicate edge and random edges."""
    rng = random.Random(3)
    chain = rng.sample(range(100, 200), 40)
    random_edges = [(rng.randrange(30), rng.randrange(30)) for _ in range(30)]
    return [
        *zip(chain, chain[1:]),
        (50, 51),
        (51, 52),
        (52, 50),
        (60, 60),
        (70, 71),
        (70, 71),
        *random_edges,
    ]


def test_shortest_hops_match_bfs(spark):
    edges = make_edge_case_graph()
    actual = collect_sorted_rows(
        graphs.shortest_hops(make_df(spark, EDGES_SCHEMA, edges))
    )
    assert actual == sorted(
        (*pair, hops) for pair, hops in bfs_distances(edges).items()
    )


def test_connected_components_match_bfs(spark):
    edges = make_edge_case_graph()
    component_ids = {}
    for node, reachable_node in bfs_distances(edges + [edge[::-1] for edge in edges]):
        component_ids[node] = min(component_ids.get(node, node), reachable_node)
    actual = collect_sorted_rows(
        graphs.connected_components(make_df(spark, EDGES_SCHEMA, edges))
    )
    assert actual == sorted(
        (node, component)
        for node, component in component_ids.items()
        if node != component
    )
