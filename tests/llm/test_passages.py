import re
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from haulbook.llm import jobs, minhash, passages
from haulbook.llm.passages import PassageDedupConfig, remove_repeated_passages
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


def word_ngrams(words: list, length: int) -> list[tuple]:
    return [
        tuple(words[start : start + length]) for start in range(len(words) - length + 1)
    ]


def units(text: str | None) -> list[tuple]:
    """Return (kind, words, word offset) for every paragraph and every 50-word sliding window."""
    spans = [
        ("window", ngram, pos)
        for pos, ngram in enumerate(word_ngrams((text or "").encode().split(), 50))
    ]
    start = 0
    for line in (text or "").encode().split(b"\n"):
        words = tuple(line.split())
        spans += [("paragraph", words, start)] * bool(words)
        start += len(words)
    return spans


def brute_force(rows: list[tuple]) -> list[tuple]:
    shingles = {
        words: set(word_ngrams(words, 5))
        for _, text in rows
        for kind, words, _ in units(text)
        if kind == "paragraph"
    }
    inverted_index = defaultdict(list)
    for words, paragraph_shingles in shingles.items():
        for shingle in paragraph_shingles:
            inverted_index[shingle].append(words)
    candidate_pairs = {
        pair
        for paragraphs in inverted_index.values()
        for pair in combinations(paragraphs, 2)
    }
    similar_pairs = [
        (a, b)
        for a, b in candidate_pairs
        if 5 * len(shingles[a] & shingles[b]) >= 4 * len(shingles[a] | shingles[b])
    ]
    clusters = reference_connected_components(shingles, similar_pairs)
    first_doc_ids = {}
    results = []
    for doc_id, text in sort_rows(rows):
        duplicate_positions = {"paragraph": set(), "window": set()}
        for kind, words, start in units(text):
            if (
                first_doc_ids.setdefault(
                    (kind, clusters[words] if kind == "paragraph" else hash(words)),
                    doc_id,
                )
                != doc_id
            ):
                duplicate_positions[kind].update(range(start, start + len(words)))
        contiguous_runs = (
            run
            for run in word_ngrams(sorted(duplicate_positions["paragraph"]), 50)
            if run[-1] - run[0] == 49
        )
        removed_positions = duplicate_positions["window"].union(*contiguous_runs)
        positions = iter(range(len(text or "")))
        deduped_text = text and re.sub(
            r"(?a)\S+\s*",
            lambda match: "" if next(positions) in removed_positions else match[0],
            text,
        )
        results.append((doc_id, deduped_text, len(removed_positions)))
    return sort_rows(results)


def replace_words(text: str, *positions: int) -> str:
    return " ".join(
        f"edit{pos}" if pos in positions else word
        for pos, word in enumerate(text.split())
    )


def test_job_matches_brute_force(spark, sample_data):
    actual = collect_sorted_rows(
        jobs.deduplicated_passages(spark, sample_data),
        "doc_id",
        "text",
        "n_removed_words",
    )
    assert actual == brute_force(
        read_table_rows(sample_data, "documents", "doc_id", "text")
    )


def test_removes_known_duplicates_and_handles_edge_case_rows(spark):
    paragraph = prose(1, 90)
    passage = prose(2, 51)
    short = prose(3, 49)
    long = prose(4, 60_000)
    rows = [
        (
            1,
            f"héading\n{paragraph}\n{prose(10, 80)} {passage} {prose(11, 80)}\n{short}",
        ),
        (2, f"😀 intro\n{replace_words(paragraph, 45)}\nending"),
        (3, replace_words(paragraph, 45, 20)),
        (4, replace_words(paragraph, 45, 20, 70)),
        (5, f"{prose(12, 100)} {passage} {prose(13, 100)}"),
        (6, passage.replace(" ", "\n")),
        (7, f"{prose(14, 10)}\n{short}"),
        (8, f"{prose(15, 60)}\n{prose(15, 60)}"),
        (9, long),
        (10, long),
        (11, replace_words(long, 30_000)),
        (12, prose(16, 70)),
        (12, prose(16, 70)),
        (None, prose(16, 70)),
        (13, short),
        (14, short),
        *EDGE_CASE_ROWS,
    ]
    result = remove_repeated_passages(
        add_clashing_columns(make_corpus(spark, rows), "n_removed_words")
    ).collect()
    assert_clashing_columns_preserved(result)
    assert sort_rows(
        (row.doc_id, row.text, row.n_removed_words) for row in result
    ) == brute_force(rows)

    rows_by_id = {row.doc_id: row for row in result}
    removed_counts = [rows_by_id[doc_id].n_removed_words for doc_id in range(1, 15)]
    assert removed_counts == [0, 90, 90, 90, 51, 51, 0, 0, 0, 60_000, 60_000, 0, 0, 0]
    assert rows_by_id[2].text == "😀 intro\nending"
    assert rows_by_id[2].removed_spans == [(8, len(rows[1][1]) - len("ending"))]
    assert rows_by_id[5].text == f"{prose(12, 100)} {prose(13, 100)}"


def test_min_words_applies_to_consecutive_duplicate_paragraphs(spark):
    """The passages and their edits are synthetic. None contains an exact 50-word duplicate."""
    first = prose(1, 31)
    second = prose(2, 26)
    third = prose(3, 10)
    heading = prose(4, 3)
    long_enough = prose(5, 21)
    too_short = prose(6, 20)
    standalone = prose(7, 49)
    edited = replace_words(second, 0)
    rows = [
        (1, f"{first}\n{second}\n{third}\n{long_enough}\n{too_short}\n{heading}"),
        (2, f"{first}\n{edited}\n{third}\nending"),
        (3, f"intro\n{edited}\n\n \r\n{heading}\n{long_enough}\nmiddle\n{third}"),
        (4, f"{too_short}\n{heading}\n{edited}"),
        (5, f"{edited}\n{replace_words(heading, 1)}\n{first}"),
        (6, f"{heading}\n{prose(8, 60)}\n{third}"),
        (7, standalone),
        (8, standalone),
        (9, f"{standalone} more"),
    ]
    actual = collect_sorted_rows(
        remove_repeated_passages(make_corpus(spark, rows)),
        "doc_id",
        "text",
        "n_removed_words",
    )
    assert [removed_count for *_, removed_count in actual] == [
        0,
        67,
        50,
        0,
        0,
        0,
        0,
        0,
        50,
    ]
    assert [text for _, text, _ in actual[1:3]] == ["ending", f"intro\nmiddle\n{third}"]
    assert actual == brute_force(rows)


def test_skewed_lsh_buckets_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(passages, "BLOCK_ROWS", 16)
    shared_prefix_texts = [
        f"{prose(1, 45)} {prose(100 + n, 5 + n % 30)}" for n in range(150)
    ]
    near_duplicates = [
        replace_words(prose(2, 90), 30 + n % 30, n % 7) for n in range(100)
    ]
    rows = list(
        enumerate(
            [
                *shared_prefix_texts,
                *near_duplicates,
                *(replace_words(text, 30) for text in shared_prefix_texts[::7]),
            ]
        )
    )
    result = remove_repeated_passages(make_corpus(spark, rows))
    assert collect_sorted_rows(
        result, "doc_id", "text", "n_removed_words"
    ) == brute_force(rows)


def test_empty_corpus(spark):
    assert remove_repeated_passages(make_corpus(spark, [])).count() == 0


def test_tuning_picks_most_selective_banding_that_meets_recall():
    assert minhash.Banding.tuned(0.8, 0.999, 64) == minhash.Banding(bands=14, rows=4)
    with pytest.raises(ValueError):
        minhash.Banding.tuned(0.1, 0.999, 4)
    with pytest.raises(ValueError):
        PassageDedupConfig(min_words=3)


def test_collision_rate_at_threshold_meets_target_recall():
    banding = minhash.Banding.tuned(0.8, 0.99, 64)
    rng = np.random.default_rng(1)
    hash_sets = rng.integers(-(2**63), 2**63, (3000, 100))
    assert (
        np.mean(
            [
                (banding.keys(hashes[:90]) == banding.keys(hashes[10:])).any()
                for hashes in hash_sets
            ]
        )
        > 0.985
    )


@given(st.lists(st.sets(st.integers(0, 9), min_size=1), min_size=1, max_size=6))
def test_jaccard_is_exact(sets):
    expected = [[5 * len(a & b) >= 4 * len(a | b) for b in sets] for a in sets]
    assert (
        minhash.jaccard_at_least(
            [np.array(sorted(values)) for values in sets], 0.8
        ).tolist()
        == expected
    )
