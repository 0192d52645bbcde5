import random
from itertools import combinations

import numpy as np
import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from haulbook.llm import jobs, simhash
from haulbook.llm.simhash import Pigeonring
from haulbook.sources.workspace import Scratch
from tests.comparisons import sort_rows, collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_clashing_columns_preserved,
    add_clashing_columns,
    make_corpus,
    reference_connected_components,
    prose,
    read_table_rows,
)

LONG_TEXT = prose(1, 3000)
ROWS = [
    (5, LONG_TEXT),
    (3, LONG_TEXT.upper()),
    (8, f"{LONG_TEXT} one more"),
    (None, LONG_TEXT),
    (4, "two words"),
    (4, "two words"),
    (4, prose(2, 40)),
    (6, prose(3, 150_000)),
    (7, "a b c d e"),
    *EDGE_CASE_ROWS,
]


def reference_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = (
        [b" ".join(words[start : start + 4]) for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_groups(fingerprints: set[int], max_distance: int = 4) -> dict[int, int]:
    edges = (
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    )
    return reference_connected_components(fingerprints, edges)


def brute_force(rows: list[tuple]) -> list[tuple]:
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    groups = reference_groups({value for _, value in fingerprints})
    min_doc_ids = {}
    for doc_id, value in sort_rows(fingerprints):
        min_doc_ids.setdefault(groups[value], doc_id)
    return sort_rows(
        (doc_id, value, min_doc_ids[groups[value]]) for doc_id, value in fingerprints
    )


def test_job_matches_brute_force(spark, sample_data):
    expected = brute_force(read_table_rows(sample_data, "documents", "doc_id", "text"))
    assert collect_sorted_rows(jobs.near_duplicates(spark, sample_data)) == [
        (doc_id, f"{value:016x}", component_id)
        for doc_id, value, component_id in expected
    ]


def test_edge_case_rows_match_brute_force(spark):
    actual = simhash.find_near_duplicate_groups(
        add_clashing_columns(make_corpus(spark, ROWS), "fingerprint", "component_id")
    ).collect()
    assert sort_rows(
        (doc_id, value % 2**64, component_id) for doc_id, value, component_id in actual
    ) == brute_force(ROWS)


def test_deduplication_keeps_one_row_per_group(spark):
    docs = add_clashing_columns(make_corpus(spark, ROWS), "stays")
    deduped = simhash.drop_near_duplicates(docs)
    assert deduped.columns == docs.columns
    assert_clashing_columns_preserved(deduped.collect())
    assert [doc_id for (doc_id,) in collect_sorted_rows(deduped, "doc_id")] == [
        3,
        4,
        4,
        6,
        7,
        9001,
        9004,
        None,
    ]


def test_empty_corpus(spark):
    assert simhash.find_near_duplicate_groups(make_corpus(spark, [])).count() == 0


@given(st.integers(0, 7), st.integers(1, 4), st.randoms(use_true_random=False))
def test_pairs_within_hamming_distance_share_key_and_pass_chain_filter(
    distance, key_segments, rng
):
    ring = Pigeonring(distance, key_segments)
    diff_mask = sum(1 << bit for bit in rng.sample(range(64), distance))
    pair = np.array([0, diff_mask], np.uint64).view(np.int64)
    starts = {start for start, mask in ring.key_masks() if not diff_mask & mask}
    assert any(
        ring.compare([np.array([value, start]) for value in pair]).all()
        for start in starts
    )


def test_chain_exceeding_distance_threshold_is_pruned():
    second_segment_two_bits = 0b11 << 14
    assert not Pigeonring().compare(
        [np.array([0, 0]), np.array([second_segment_two_bits, 0])]
    )[0, 1]
    assert len(Pigeonring().key_masks()) == 25
    with pytest.raises(ValueError):
        Pigeonring(max_distance=32)


def test_buckets_exceeding_block_size_match_brute_force(spark):
    rng = random.Random(3)
    fingerprints = {
        sum(1 << bit for bit in rng.sample(range(0, 63, 2), rng.randint(0, 7))) - 2**63
        for _ in range(500)
    }
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint long"
    )
    with Scratch(spark, "test") as scratch:
        actual = dict(
            simhash.cluster_fingerprints(
                fingerprints_df, Pigeonring(), scratch, block_rows=32
            ).collect()
        )
    assert actual == {
        value: group
        for value, group in reference_groups(fingerprints).items()
        if value != group
    }


def test_key_segments_scale_with_corpus_size():
    assert [
        Pigeonring().sized_for(count).key_segments
        for count in (0, 10**8, 10**10, 10**15)
    ] == [3, 3, 4, 5]
