import math
import os
import zlib
from collections import defaultdict
from itertools import accumulate
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from haulbook.llm import jobs, tokenizing
from haulbook.llm.packing import PackingConfig, Vocabulary, pack_documents, plan_packing
from tests.comparisons import plan_nodes
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    add_clashing_columns,
    make_corpus,
    prose,
    read_table_rows,
)

WORD_VOCABULARY = jobs.load_word_vocabulary()
BYTE_BPE_VOCABULARY = Vocabulary(
    Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), end_id=50256
)
WORD_TOKENIZER = Tokenizer.from_file(str(WORD_VOCABULARY.tokenizer_file))
WORD_ENCODER = tokenizing.WordEncoder(WORD_TOKENIZER)
EDGE_CASE_FRAGMENTS = [
    *"   \t\n\x0b\x1c\x85\xa0aSJ'1.,!\"#)ΣİÉßÿ\u0301\u030c",
    "Word",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


def reference_token_ids(rows: list[tuple], vocabulary: Vocabulary) -> dict:
    tokenizer = Tokenizer.from_file(str(vocabulary.tokenizer_file))
    return {
        doc_id: [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            vocabulary.end_id,
        ]
        for doc_id, text in rows
    }


def sum_contiguous_spans(spans) -> dict:
    """Return the total length per key, asserting its (start, length) spans are non-empty and contiguous from zero."""
    spans_by_key = defaultdict(list)
    for key, *span in spans:
        spans_by_key[key].append(span)
    for key_spans in spans_by_key.values():
        starts, lengths = zip(*sorted(key_spans))
        assert starts == (0, *accumulate(lengths[:-1])) and min(lengths) > 0
    return {
        key: sum(length for _, length in key_spans)
        for key, key_spans in spans_by_key.items()
    }


def test_job_packs_every_token_once_with_little_padding(spark, sample_data):
    token_ids = reference_token_ids(
        read_table_rows(sample_data, "documents", "doc_id", "text"), WORD_VOCABULARY
    )
    result = jobs.packed_sequences(spark, sample_data)
    segments = result.collect()
    assert not plan_nodes(result, "Exchange")
    assert sum_contiguous_spans((s.doc_id, s.start, s.length) for s in segments) == {
        doc_id: len(ids) for doc_id, ids in token_ids.items()
    }
    for segment in segments:
        assert segment.doc_tokens == len(token_ids[segment.doc_id])
        assert segment.ids_crc32 == zlib.crc32(
            np.array(
                token_ids[segment.doc_id][segment.start :][: segment.length], "<u4"
            )
        )
    sequence_lengths = sum_contiguous_spans(
        (s.sequence_id, s.offset, s.length) for s in segments
    ).values()
    assert max(sequence_lengths) <= 4096 and sum(sequence_lengths) > 0.99 * 4096 * len(
        sequence_lengths
    )


@pytest.mark.parametrize(
    "vocabulary", [WORD_VOCABULARY, BYTE_BPE_VOCABULARY], ids=["by word", "whole texts"]
)
def test_edge_case_rows_round_trip(spark, vocabulary):
    rows = [(n, prose(n, 7 * n)) for n in range(40)] + [
        (50, prose(50, 60_000)),
        *EDGE_CASE_ROWS,
    ]
    docs = add_clashing_columns(make_corpus(spark, rows), "length", "offset")
    segments = pack_documents(
        docs, vocabulary, PackingConfig(capacity=128, pool_sequences=4)
    ).collect()
    assert (
        max(
            sum_contiguous_spans(
                (s.sequence_id, s.offset, s.length) for s in segments
            ).values()
        )
        <= 128
    )
    restored = defaultdict(list)
    for segment in sorted(segments, key=lambda segment: segment.start):
        restored[segment.doc_id] += np.frombuffer(segment.token_ids, "<u4").tolist()
    assert restored == reference_token_ids(rows, vocabulary)


def test_duplicate_rows_and_empty_corpus(spark):
    assert (
        pack_documents(make_corpus(spark, [(1, "twice")] * 2), WORD_VOCABULARY).count()
        == 2
    )
    assert pack_documents(make_corpus(spark, []), WORD_VOCABULARY).count() == 0


@given(st.lists(st.integers(1, 50), min_size=1, max_size=40))
def test_packing_minimizes_sequence_count(lengths):
    segments = plan_packing(lengths, PackingConfig(capacity=16))
    assert sum_contiguous_spans(
        (s.document, s.start, s.length) for s in segments
    ) == dict(enumerate(lengths))
    sequence_lengths = sum_contiguous_spans(
        (s.sequence, s.offset, s.length) for s in segments
    )
    assert (
        list(sequence_lengths) == list(range(math.ceil(sum(lengths) / 16)))
        and max(sequence_lengths.values()) <= 16
    )


def test_segments_are_assigned_by_lowest_cost_not_most_free_space():
    segments = plan_packing(
        [10, 6, 5, 3, 3], PackingConfig(capacity=16, attention_tokens=1)
    )
    assert [(segment.sequence, segment.document) for segment in segments] == [
        (0, 0),
        (0, 4),
        (1, 1),
        (1, 2),
        (1, 3),
    ]


@settings(deadline=None, max_examples=1000)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join),
        min_size=1,
    )
)
def test_word_encoder_matches_tokenizer(texts):
    expected = [
        WORD_TOKENIZER.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [ids.tolist() for ids in WORD_ENCODER.encode(texts)] == expected


def test_word_cache_eviction_preserves_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizing, "WORD_MEMORY_BYTES", 100)
    for text in (prose(1, 3000), prose(2, 10), prose(1, 3000)):
        assert (
            WORD_ENCODER.encode([text])[0].tolist()
            == WORD_TOKENIZER.encode(text, add_special_tokens=False).ids
        )
