"""Build edges between similar members of hash buckets without materializing all pairs.

The edges produce the same connected components as an all-pairs comparison within each bucket. Each comparison runs
on a tile of at most two blocks of a bucket, which bounds task memory, and emits at most one edge per member
regardless of how many pairs are similar.
"""

from collections.abc import Callable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulbook.llm.batches import to_numpy_views, batch_by_size, prepare_workers
from haulbook.sources.workspace import Scratch

# Takes the feature arrays of members of one bucket and returns a boolean pairwise similarity matrix.
Comparison = Callable[[list[np.ndarray]], np.ndarray]

BLOCK_ROWS = 1024
# Approximate number of members of a large bucket that are replicated to each of its blocks.
NUM_PIVOTS = 8
_OUTPUT_ROWS = 50_000


def filter_shared_buckets(members: DataFrame, scratch: Scratch) -> DataFrame:
    """Keep rows whose ``bucket`` has more than one member, and add the bucket's ``size``."""
    bucket_sizes = (
        members.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1")
    )
    return members.join(scratch.store(bucket_sizes), "bucket")


def build_spanning_edges(
    members: DataFrame,
    compare: Comparison,
    scratch: Scratch,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return (``node``, ``neighbour``) edges that span each connected component of similar members.

    Large buckets are hash-partitioned into blocks that share a few pivots. In a bucket of near-duplicates, almost
    every member connects to the same pivot within its own block, so it is resolved in linear time. Only the
    unresolved members are then compared against all blocks.

    Args:
        members: DataFrame with ``bucket``, ``size`` (bucket size), ``node`` and ``features`` (array of longs).
    """
    prepare_workers(members.sparkSession)
    member_hash = F.xxhash64("bucket", "node")
    num_blocks = F.ceil(F.col("size") / block_rows)
    is_pivot = F.pmod(member_hash, "size") < NUM_PIVOTS
    assigned_blocks = F.when(is_pivot, _index_range(num_blocks)).otherwise(
        F.array(F.pmod(member_hash, num_blocks))
    )
    initial_tiles = members.withColumns(
        {"block": F.explode(assigned_blocks), "rival": F.lit(0)}
    )
    roots = scratch.store(_find_tile_roots(initial_tiles, compare, is_pivot))

    large_bucket_members = members.filter(F.col("size") > block_rows)
    if not large_bucket_members.isEmpty():
        unresolved = scratch.store(
            large_bucket_members.join(
                _find_connected_members(roots, large_bucket_members, scratch),
                ["bucket", "node"],
                "left_anti",
            )
        )
        unresolved_block_counts = scratch.store(
            unresolved.groupBy("bucket").agg(
                F.ceil(F.count("*") / block_rows).alias("rivals")
            )
        )
        unresolved_tile_cols = {
            "block": F.explode(_index_range(num_blocks)),
            "rival": F.pmod(member_hash, "rivals"),
        }
        member_tile_cols = {
            "block": F.pmod(member_hash, num_blocks),
            "rival": F.explode(_index_range(F.col("rivals"))),
        }
        tiles = unresolved.join(unresolved_block_counts, "bucket").withColumns(
            unresolved_tile_cols
        )
        tiles = tiles.unionByName(
            large_bucket_members.join(unresolved_block_counts, "bucket").withColumns(
                member_tile_cols
            )
        )
        roots = roots.unionByName(_find_tile_roots(tiles, compare, is_pivot))
    return roots.select("node", F.col("root").alias("neighbour"))


def _index_range(count: Column) -> Column:
    return F.sequence(F.lit(0), count - 1)


def _find_connected_members(
    roots: DataFrame, large_bucket_members: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return the members of large buckets that are already connected to their bucket's most common root."""
    root_counts = (
        roots.groupBy("bucket", "root")
        .count()
        .join(large_bucket_members.select("bucket").distinct(), "bucket")
    )
    top_roots = scratch.store(
        root_counts.groupBy("bucket").agg(F.max_by("root", "count").alias("root"))
    )
    return roots.join(top_roots, ["bucket", "root"], "left_semi")


def _find_tile_roots(
    tiles: DataFrame, compare: Comparison, is_pivot: Column
) -> DataFrame:
    """Return the tile-local component ``root`` of each member with a match in its tile, preferring pivots as roots."""

    def iter_members(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            yield from zip(
                *(column.to_numpy().tolist() for column in batch.columns[:4]),
                to_numpy_views(batch["features"]),
            )

    def assign_roots(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, int, int]]:
        for (bucket, _, _), rows in groupby(iter_members(batches), itemgetter(0, 1, 2)):
            *_, nodes, features = zip(*rows)
            for component in _find_connected_groups(compare(list(features))):
                yield from (
                    (bucket, nodes[index], nodes[component[0]]) for index in component
                )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in batch_by_size(assign_roots(batches), lambda row: 1, _OUTPUT_ROWS):
            yield pa.record_batch(
                [pa.array(column, pa.int64()) for column in zip(*rows)],
                ["bucket", "node", "root"],
            )

    tile_key = ["bucket", "block", "rival"]
    sorted_tiles = tiles.repartition(*tile_key).sortWithinPartitions(
        *tile_key, is_pivot.desc(), "node"
    )
    return sorted_tiles.select(*tile_key, "node", "features").mapInArrow(
        process_partition, "bucket long, node long, root long"
    )


def _find_connected_groups(adjacency: np.ndarray) -> Iterator[list[int]]:
    """Yield connected components of two or more nodes as lists of row indices, lowest index first.

    ``adjacency`` must be a symmetric boolean matrix with a true diagonal.
    """
    if len(adjacency) > 1 and adjacency[0].all():
        yield list(range(len(adjacency)))
        return
    unvisited = adjacency.sum(axis=1) > 1
    while unvisited.any():
        component = []
        frontier = np.array([unvisited.argmax()])
        while len(frontier):
            unvisited[frontier] = False
            component += frontier.tolist()
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
        yield component
