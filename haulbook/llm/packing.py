"""Pack tokenized documents into full sequences with balanced training cost.

With attention masked to each piece, a piece of ``n`` tokens costs ``n`` plus a multiple of ``n`` squared. Pieces
are assigned, longest first, to the lowest-cost sequence with enough free capacity.

Each task packs its own partition in size-bounded pools. Neither texts nor tokens are shuffled, and each pool needs
less than one sequence of padding.
"""

import heapq
import math
import os
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from haulbook.llm.batches import (
    iter_texts,
    batch_by_size,
    prepare_workers,
    release_memory,
)
from haulbook.llm.tokenizing import encoder_for

PIECE_SCHEMA = pa.schema(
    [
        (name, pa.int64())
        for name in ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset")
    ]
    + [("token_ids", pa.binary())]
)
_ENCODE_BATCH_CHARS = 1 << 20
_OUTPUT_BATCH_TOKENS = 1 << 19
_SEQUENCES_PER_TASK = 1 << 32


@dataclass(frozen=True)
class Vocabulary:
    """Tokenizer settings for encoding documents as token ids.

    Attributes:
        tokenizer_file: Path to a ``tokenizers`` JSON file on the driver.
        end_id: Token id appended to every document.
        uncased_words: Whether the tokenizer lowercases, drops whitespace and splits letters from punctuation.
            If so, each word can be encoded once and cached.
    """

    tokenizer_file: str | os.PathLike
    end_id: int
    uncased_words: bool = False


@dataclass(frozen=True)
class PackingConfig:
    """Sequence length and cost model settings.

    Attributes:
        capacity: Maximum number of tokens per sequence.
        attention_tokens: Piece length at which the quadratic cost equals the linear cost.
        pool_sequences: Approximate number of sequences balanced together in one pool.
    """

    capacity: int = 4096
    attention_tokens: float = 8192
    pool_sequences: int = 1024

    def __post_init__(self) -> None:
        if min(self.capacity, self.attention_tokens, self.pool_sequences) <= 0:
            raise ValueError(
                "the capacity, the attention length and the pool size must be positive"
            )

    def cost(self, n_tokens: int) -> float:
        return n_tokens + n_tokens**2 / self.attention_tokens


class Piece(NamedTuple):
    document: int
    start: int
    length: int
    sequence: int
    offset: int


def pack_documents(
    docs: DataFrame, vocabulary: Vocabulary, config: PackingConfig = PackingConfig()
) -> DataFrame:
    """Tokenize and pack documents, returning one row per piece. Every token belongs to exactly one piece.

    A piece covers ``length`` tokens from ``start`` in a document of ``doc_tokens`` tokens, and is placed at ``offset``
    in sequence ``sequence_id``. ``token_ids`` holds its ids as little-endian uint32 values. Sequence ids are
    unique but not consecutive.

    A null or empty text yields only the end id. Rows with null or duplicate ids are still packed, and pieces of
    equal length are assigned in ``doc_id`` order. Other input columns are dropped.
    """
    prepare_workers(docs.sparkSession)
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(
        Path(vocabulary.tokenizer_file).read_text(encoding="utf-8")
    )

    def tokenize(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int | None, np.ndarray]]:
        encoder = encoder_for(tokenizer_json.value, vocabulary.uncased_words)
        end_token = np.array([vocabulary.end_id], "<u4")
        rows = (
            row
            for batch in batches
            for row in zip(batch["doc_id"].to_pylist(), iter_texts(batch["text"]))
        )
        for row_batch in batch_by_size(
            rows, lambda row: len(row[1]) + 64, _ENCODE_BATCH_CHARS
        ):
            doc_ids, texts = zip(*row_batch)
            yield from zip(
                doc_ids,
                (
                    np.concatenate([ids, end_token])
                    for ids in encoder.encode(list(texts))
                ),
            )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_sequence = TaskContext.get().partitionId() * _SEQUENCES_PER_TASK
        for pool in batch_by_size(
            tokenize(batches),
            lambda row: len(row[1]),
            config.pool_sequences * config.capacity,
        ):
            pieces = plan_packing([len(ids) for _, ids in pool], config)
            for piece_batch in batch_by_size(
                pieces, lambda piece: piece.length, _OUTPUT_BATCH_TOKENS
            ):
                yield _build_piece_batch(pool, piece_batch, first_sequence)
            first_sequence += pieces[-1].sequence + 1
            pool.clear()
            release_memory()

    # Sort within partitions so that packing is deterministic across task retries.
    sorted_docs = docs.selectExpr(
        "CAST(doc_id AS LONG) AS doc_id", "text"
    ).sortWithinPartitions("doc_id", "text")
    return sorted_docs.mapInArrow(pack_partition, from_arrow_schema(PIECE_SCHEMA))


def plan_packing(lengths: list[int], config: PackingConfig) -> list[Piece]:
    """Assign documents of the given lengths to the fewest sequences, returning pieces sorted by sequence and offset.

    Long documents fill whole sequences first. The remainder is split further only if it fits in no sequence.
    """
    capacity = config.capacity
    pieces = []
    for doc_index, length in enumerate(lengths):
        for start in range(0, length - capacity + 1, capacity):
            pieces.append(Piece(doc_index, start, capacity, len(pieces), 0))

    sequences = _OpenSequences(
        range(len(pieces), math.ceil(sum(lengths) / capacity)), capacity
    )
    for doc_index in sorted(
        range(len(lengths)), key=lambda i: -(lengths[i] % capacity)
    ):
        remaining = lengths[doc_index] % capacity
        while remaining:
            cost, sequence, free_space = sequences.take(remaining)
            length = min(remaining, free_space)
            pieces.append(
                Piece(
                    doc_index,
                    lengths[doc_index] - remaining,
                    length,
                    sequence,
                    capacity - free_space,
                )
            )
            sequences.put(cost + config.cost(length), sequence, free_space - length)
            remaining -= length
    return sorted(pieces, key=lambda piece: (piece.sequence, piece.offset))


def _build_piece_batch(
    pool: list[tuple[int | None, np.ndarray]], pieces: list[Piece], first_sequence: int
) -> pa.RecordBatch:
    def to_row(piece: Piece) -> tuple:
        doc_id, ids = pool[piece.document]
        token_bytes = ids[piece.start : piece.start + piece.length].tobytes()
        return (
            doc_id,
            piece.start,
            piece.length,
            len(ids),
            first_sequence + piece.sequence,
            piece.offset,
            token_bytes,
        )

    return pa.record_batch(
        [list(column) for column in zip(*map(to_row, pieces))], PIECE_SCHEMA
    )


class _OpenSequences:
    """Min-heap of open sequences by cost. Those too full for a piece move to a free-space max-heap until one fits."""

    def __init__(self, sequences: range, capacity: int) -> None:
        self._by_cost = [(0.0, sequence, capacity) for sequence in sequences]
        self._by_room: list[tuple[int, tuple[float, int, int]]] = []

    def take(self, n_tokens: int) -> tuple[float, int, int]:
        """Pop (cost, index, free space) for the lowest-cost sequence that fits ``n_tokens``, or else the emptiest."""
        while self._by_room and -self._by_room[0][0] >= n_tokens:
            heapq.heappush(self._by_cost, heapq.heappop(self._by_room)[1])
        while self._by_cost:
            cheapest = heapq.heappop(self._by_cost)
            if cheapest[2] >= n_tokens:
                return cheapest
            heapq.heappush(self._by_room, (-cheapest[2], cheapest))
        return heapq.heappop(self._by_room)[1]

    def put(self, cost: float, sequence: int, free_space: int) -> None:
        if free_space:
            heapq.heappush(self._by_cost, (cost, sequence, free_space))
