"""Near-duplicate document detection using 64-bit SimHash and pigeonring filtering.

The bits are split into a ring of ``max_distance + 1`` segments. If two fingerprints are within that Hamming distance,
there is a start segment from which every chain of consecutive segments stays within its proportional share of it: no
differing bit in the first segment, at most one in the first two, and so on (Qin and Xiao, "Pigeonring", 2018).

An equi-join checks the first segments of a chain and the task checks the rest. Only candidate pairs that pass the
whole chain get the full Hamming distance check. The filter has no false negatives.
"""

from dataclasses import dataclass, replace
from functools import cached_property
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulbook.llm import buckets
from haulbook.llm.batches import to_numpy_views, prepare_workers
from haulbook.llm.components import connected_components
from haulbook.llm.corpus import document_key, unique_column_name
from haulbook.llm.expressions import lower_ascii, split_on_whitespace, text_or_empty
from haulbook.sources.workspace import Scratch, materialize

FINGERPRINT_BITS = 64
# Join keys are lengthened until at most about this many unrelated fingerprints share a key by chance.
MAX_CHANCE_COLLISIONS = 32


@dataclass(frozen=True)
class Pigeonring:
    """Candidate pair filter for a maximum Hamming distance.

    Attributes:
        key_segments: Minimum number of chain segments checked by the join keys. Affects cost, never the result. At
            distance 4, three segments give 25 keys of about 26 bits per fingerprint, and four give 70 of 32 bits.
    """

    max_distance: int = 4
    key_segments: int = 3

    def __post_init__(self) -> None:
        if not 0 <= self.max_distance < FINGERPRINT_BITS // 2 or self.key_segments < 1:
            raise ValueError(
                f"the distance must be from 0 to {FINGERPRINT_BITS // 2 - 1}, and keys need at least one segment"
            )

    @property
    def segments(self) -> int:
        return self.max_distance + 1

    def budget(self, chain_length: int) -> int:
        """Return the maximum number of differing bits allowed in a chain of ``chain_length`` segments."""
        return chain_length * self.max_distance // self.segments

    def sized_for(self, num_fingerprints: int) -> "Pigeonring":
        """Return this filter with join keys long enough to limit collisions among ``num_fingerprints`` values."""
        min_key_bits = min(mask.bit_count() for _, mask in self.key_masks())
        if (
            self.key_segments >= self.segments
            or num_fingerprints >> min_key_bits <= MAX_CHANCE_COLLISIONS
        ):
            return self
        return replace(self, key_segments=self.key_segments + 1).sized_for(
            num_fingerprints
        )

    def key_masks(self) -> list[tuple[int, int]]:
        """Return the (start segment, bit mask) pairs used to build join keys.

        Two fingerprints whose chain is within budget match on at least one mask of its start segment. Each differing
        bit falls in one half-segment, so each mask covers the chain except for one combination of half-segments
        that the budgets allow to differ.
        """
        length = min(self.key_segments, self.segments)
        allowed_exclusions = [
            excluded
            for excluded in combinations(range(2 * length), self.budget(length))
            if all(
                count <= self.budget(half // 2 + 1)
                for count, half in enumerate(excluded, start=1)
            )
        ]
        return [
            (
                start,
                sum(
                    self._half(2 * start + half)
                    for half in range(2 * length)
                    if half not in excluded
                ),
            )
            for start in range(self.segments)
            for excluded in allowed_exclusions
        ]

    def compare(self, members: list[np.ndarray]) -> np.ndarray:
        """Return a bucket's adjacency matrix. Each member holds a fingerprint and the bucket's start segment."""
        fingerprints = np.array(members)[:, 0].astype(np.uint64)
        differences = (fingerprints[:, None] ^ fingerprints).ravel()
        candidates = np.arange(len(differences))
        for mask, budget in self._chains[members[0][1]]:
            candidates = candidates[
                np.bitwise_count(differences[candidates] & mask) <= budget
            ]
        adjacency = np.zeros(len(differences), bool)
        adjacency[candidates] = (
            np.bitwise_count(differences[candidates]) <= self.max_distance
        )
        return adjacency.reshape(len(members), -1)

    @cached_property
    def _chains(self) -> list[list[tuple[np.uint64, int]]]:
        """The (mask, budget) of each partial chain by start segment. Skips length 1, which every join key checks."""
        return [
            [
                (
                    np.uint64(
                        sum(self._half(2 * start + half) for half in range(2 * length))
                    ),
                    self.budget(length),
                )
                for length in range(2, self.segments)
            ]
            for start in range(self.segments)
        ]

    def _half(self, index: int) -> int:
        """Return the bit mask of the half-segment at ``index``, wrapping around the ring."""
        num_halves = 2 * self.segments
        low, high = (
            FINGERPRINT_BITS * (index % num_halves + offset) // num_halves
            for offset in (0, 1)
        )
        return (1 << high) - (1 << low)


def compute_fingerprints(docs: DataFrame, shingle_size: int = 4) -> DataFrame:
    """Return the ``document`` key and SimHash ``fingerprint`` of every row.

    A bit is set if it is set in more than half of the shingle hashes. Shingles are word n-grams, ASCII-lowercased,
    joined by spaces and hashed with XXH64 (seed 42). Repeated shingles count each time. A text shorter than
    ``shingle_size`` words is a single shingle, and a text that is null or has no words gets fingerprint zero.
    """
    prepare_workers(docs.sparkSession)
    words = F.col("words")

    def hash_shingle(start: Column) -> Column:
        return F.xxhash64(
            F.concat_ws(
                " ", *(F.get(words, start + offset) for offset in range(shingle_size))
            )
        )

    @F.arrow_udf("long")
    def simhash_udf(hashes: pa.Array) -> pa.Array:
        bits = np.zeros((len(hashes), FINGERPRINT_BITS), bool)
        for row, values in enumerate(to_numpy_views(hashes)):
            bit_counts = (
                np.unpackbits(values.view(np.uint8))
                .reshape(-1, FINGERPRINT_BITS)
                .sum(axis=0, dtype=np.uint32)
            )
            bits[row] = bit_counts > len(values) // 2
        return pa.array(np.packbits(bits).view(np.int64))

    starts = F.sequence(F.lit(0), F.greatest(F.size(words) - shingle_size, F.lit(0)))
    shingle_hashes = F.when(
        F.size(words) > 0, F.transform(starts, hash_shingle)
    ).otherwise(F.array())
    words_df = docs.select(
        document_key().alias("document"),
        split_on_whitespace(lower_ascii(text_or_empty())).alias("words"),
    )
    return words_df.select("document", simhash_udf(shingle_hashes).alias("fingerprint"))


def find_near_duplicate_groups(
    docs: DataFrame, shingle_size: int = 4, ring: Pigeonring = Pigeonring()
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (its connected component's minimum id).

    Texts that are null or have no words get fingerprint zero and are matched like any other. Duplicate rows are
    preserved. Rows with a null id are also matched, and a group containing only such rows has a null
    ``component_id``. All other columns are dropped.
    """
    with Scratch(docs.sparkSession, "simhash") as scratch:
        clustered = _cluster_documents(docs, shingle_size, ring, scratch)
        component_ids = scratch.store(
            clustered.groupBy("group").agg(
                F.min("document.doc_id").alias("component_id")
            )
        )
        result = clustered.join(component_ids, "group").select(
            "document.doc_id", "fingerprint", "component_id"
        )
        return materialize(result, "near-duplicates")


def drop_near_duplicates(
    docs: DataFrame, shingle_size: int = 4, ring: Pigeonring = Pigeonring()
) -> DataFrame:
    """Keep exactly one row, with all its columns, for each group from ``find_near_duplicate_groups``.

    The row with the lowest ``doc_id`` is kept, with nulls sorted last. Ties are broken by the text hash. Among rows
    with the same id and text, an arbitrary one is kept.
    """
    with Scratch(docs.sparkSession, "simhash") as scratch:
        clustered = _cluster_documents(docs, shingle_size, ring, scratch)
        sort_key = F.struct(F.col("document.doc_id").isNull(), "document")
        canonical = clustered.groupBy("group").agg(
            F.min(sort_key)["document"].alias("first"), F.count("*").alias("size")
        )
        members = clustered.join(scratch.store(canonical.filter("size > 1")), "group")
        duplicates = members.groupBy(
            "document", (F.col("document") == F.col("first")).alias("stays")
        ).count()
        duplicate_keys = materialize(
            duplicates.filter("NOT stays OR count > 1"), "near-duplicates"
        )

    key_col = unique_column_name(docs, "_key")
    keyed = docs.withColumn(key_col, document_key())
    duplicate_keys = duplicate_keys.withColumnRenamed("document", key_col)
    deduplicated = keyed.join(duplicate_keys, key_col, "left_anti")
    repeated_canonical_keys = duplicate_keys.filter("stays")
    if not repeated_canonical_keys.isEmpty():
        # Materialize the join separately so that duplicates are dropped within each task before the shuffle.
        duplicates = materialize(
            keyed.join(repeated_canonical_keys, key_col, "left_semi"), "repeated-rows"
        )
        deduplicated = deduplicated.unionByName(duplicates.dropDuplicates([key_col]))
    return deduplicated.drop(key_col)


def cluster_fingerprints(
    fingerprints: DataFrame,
    ring: Pigeonring,
    scratch: Scratch,
    block_rows: int = buckets.BLOCK_ROWS,
) -> DataFrame:
    """Map each ``fingerprint`` to ``group``, the minimum of its connected component, omitting the minimum itself."""
    masks = (
        F.struct(F.lit(start).alias("start"), _to_signed_long(mask).alias("mask"))
        for start, mask in ring.key_masks()
    )
    bucket = F.xxhash64("start", "mask", F.col("node").bitwiseAND(F.col("mask")))
    nodes = fingerprints.select(F.col("fingerprint").alias("node")).distinct()
    members = nodes.select("node", F.inline(F.array(*masks))).select(
        bucket.alias("bucket"), "node", "start"
    )
    candidates = scratch.store(
        buckets.filter_shared_buckets(members, scratch)
    ).withColumn("features", F.array("node", "start"))
    edges = buckets.build_spanning_edges(
        candidates.drop("start"), ring.compare, scratch, block_rows
    )
    return connected_components(edges, scratch).toDF("fingerprint", "group")


def _cluster_documents(
    docs: DataFrame, shingle_size: int, ring: Pigeonring, scratch: Scratch
) -> DataFrame:
    fingerprints = scratch.store(compute_fingerprints(docs, shingle_size))
    clustered = fingerprints.join(
        cluster_fingerprints(
            fingerprints, ring.sized_for(fingerprints.count()), scratch
        ),
        "fingerprint",
        "left",
    )
    return scratch.store(
        clustered.withColumn("group", F.coalesce("group", "fingerprint"))
    )


def _to_signed_long(unsigned: int) -> Column:
    return F.lit(
        unsigned - (unsigned >> (FINGERPRINT_BITS - 1) << FINGERPRINT_BITS)
    ).cast("long")
