import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from haulbook.llm import buckets
from haulbook.llm.components import connected_components
from haulbook.sources.workspace import Scratch
from tests.llm.corpora import reference_connected_components

RNG = random.Random(1)
SHUFFLED_NODES = RNG.sample(range(-100, 100), 200)
RANDOM_EDGES = [tuple(RNG.sample(range(300), 2)) for _ in range(150)]
GRAPHS = {
    "none": [],
    "loops": [(1, 1), (2, 2)],
    "long path": list(zip(SHUFFLED_NODES, SHUFFLED_NODES[1:])),
    "hub, repeats and noise": [(999, n) for n in range(50)] * 2 + RANDOM_EDGES,
}


@pytest.mark.parametrize("links", GRAPHS.values(), ids=GRAPHS)
def test_components_match_union_find(spark, links):
    expected = reference_connected_components(
        {node for edge in links for node in edge}, links
    )
    with Scratch(spark, "test") as scratch:
        actual = connected_components(
            spark.createDataFrame(links, "node long, neighbour long"), scratch
        ).collect()
    assert sorted(actual) == sorted(
        (node, component_id)
        for node, component_id in expected.items()
        if node != component_id
    )


def test_bucket_splitting_preserves_connectivity_and_bounds_comparison_size(spark):
    rng = random.Random(2)
    values = [500 + n % 3 for n in range(200)] + [
        rng.randrange(1000) for _ in range(150)
    ]

    def within_distance(members):
        assert len(members) < 150
        return np.abs(np.array(members) - np.array(members).T) <= 2

    members = spark.createDataFrame(list(enumerate(values)), "node long, value long")
    members = members.select(
        F.lit(7).cast("long").alias("bucket"),
        "node",
        F.array("value").alias("features"),
    )
    with Scratch(spark, "test") as scratch:
        edges = buckets.build_spanning_edges(
            buckets.filter_shared_buckets(members, scratch),
            within_distance,
            scratch,
            40,
        ).collect()

    nodes = range(len(values))
    pairs = [
        (a, b) for a, b in combinations(nodes, 2) if abs(values[a] - values[b]) <= 2
    ]
    assert reference_connected_components(
        nodes, edges
    ) == reference_connected_components(nodes, pairs)
    assert len(edges) < len(pairs) / 10
