"""Deduplicate passages across documents using paragraph-level MinHash LSH.

Each line is treated as a paragraph and hashed into MinHash bands tuned for high recall. Candidates that collide are
verified by exact Jaccard similarity and clustered by connected components. Paragraphs shorter than a shingle cluster
with their exact duplicates. The first document in a cluster keeps its paragraphs. In the other documents they are
marked as duplicates, and each run of adjacent duplicates is removed if it totals at least ``min_words`` words.

Paragraph similarity misses passages that are embedded in a longer paragraph or wrapped differently. To catch these,
every window of ``min_words`` words is also treated as a paragraph, with one band of one row, and must match exactly.

Texts are scanned three times: to compute sketches, to verify candidates, and to remove spans. Identical texts are
sketched and verified only once.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from haulbook.llm import buckets, minhash
from haulbook.llm.batches import to_numpy_views, prepare_workers
from haulbook.llm.components import connected_components
from haulbook.llm.corpus import (
    unique_column_name,
    with_derived_columns,
    join_document_results,
)
from haulbook.llm.expressions import (
    NON_WHITESPACE_PATTERN,
    merge_spans,
    split_on_whitespace,
    text_or_empty,
)
from haulbook.sources.workspace import Scratch, materialize

# Maximum number of paragraphs compared pairwise in one block.
BLOCK_ROWS = 256

_LONGS = pa.list_(pa.int64())
_PARAGRAPH = pa.struct(
    {"node": pa.int64(), "start": pa.int32(), "end": pa.int32(), "buckets": _LONGS}
)
_SKETCH = pa.struct(
    {"n_words": pa.int32(), "anchors": _LONGS, "paragraphs": pa.list_(_PARAGRAPH)}
)
_SHINGLES = pa.struct({"node": pa.int64(), "features": _LONGS})
_EVIDENCE = pa.struct(
    {"window": _LONGS, "start": pa.list_(pa.int32()), "paragraphs": pa.list_(_SHINGLES)}
)
_SPANS = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
_CUT = pa.struct(
    {"text": pa.string(), "n_removed_words": pa.int64(), "removed_spans": _SPANS}
)
_LAST_ID = 2**63 - 1


@dataclass(frozen=True)
class PassageDedupConfig:
    """Thresholds for detecting duplicate passages.

    Attributes:
        min_words: Minimum length of a removed passage, so isolated headings and common phrases are preserved.
        similarity: Minimum Jaccard similarity for linking paragraphs, over shingles of ``shingle_words`` words.
        recall: Collision probability at exactly the similarity threshold. It is higher for more similar paragraphs.
        max_hashes: Maximum number of MinHash values across all bands.
    """

    min_words: int = 50
    shingle_words: int = 5
    similarity: float = 0.8
    recall: float = 0.999
    max_hashes: int = 64

    def __post_init__(self) -> None:
        if (
            not 1 <= self.shingle_words <= self.min_words
            or not 0 < self.similarity <= 1
        ):
            raise ValueError(
                "shingles need from 1 to min_words words, and the similarity must be in (0, 1]"
            )


def remove_repeated_passages(
    docs: DataFrame, config: PassageDedupConfig = PassageDedupConfig()
) -> DataFrame:
    """Remove passages from ``text`` that also occur in a document with a lower id.

    Adds ``n_removed_words`` and ``removed_spans``. Spans are code point offsets into the original text and include
    the passage's trailing whitespace. Words are split on ASCII whitespace and are case-sensitive.

    All rows are preserved. Null texts stay null, and texts shorter than ``min_words`` are never changed. Rows with
    the same id count as one document and are not deduplicated against each other. Null ids sort last. Existing
    ``n_removed_words`` and ``removed_spans`` columns are overwritten.
    """
    prepare_workers(docs.sparkSession)
    owner = F.coalesce(F.col("doc_id"), F.lit(_LAST_ID))
    text_hash = F.xxhash64("text")
    removals = _plan_removals(
        docs.select(owner.alias("owner"), text_hash.alias("text_hash"), "text"), config
    )

    def get_bounds(removal: Column) -> Column:
        return F.when(
            owner > removal["owner"], F.array(F.lit(0), removal["n_words"])
        ).otherwise(removal["bounds"])

    def build_output_columns(result: Column) -> dict[str, Column]:
        return {
            "text": F.coalesce(result["text"], "text"),
            "n_removed_words": F.zeroifnull(result["n_removed_words"]),
            "removed_spans": F.coalesce(result["removed_spans"], F.array()),
        }

    bounds_col = unique_column_name(docs, "_bounds")
    marked = join_document_results(
        docs, removals, lambda removal: {bounds_col: get_bounds(removal)}, key=text_hash
    )
    return with_derived_columns(
        marked, _remove_spans(F.col(bounds_col)), build_output_columns
    ).drop(bounds_col)


def _plan_removals(keyed_docs: DataFrame, config: PassageDedupConfig) -> DataFrame:
    """Return the lowest ``owner``, ``n_words`` and duplicate span ``bounds`` per text hash, skipping short texts."""
    with Scratch(keyed_docs.sparkSession, "passages") as scratch:
        sketched = keyed_docs.select(
            "text_hash", "owner", _compute_sketch(config).alias("sketch")
        ).groupBy("text_hash")
        texts = scratch.store(
            sketched.agg(
                F.min("owner").alias("owner"), F.first("sketch").alias("sketch")
            )
        )
        paragraphs = texts.select("text_hash", "owner", F.inline("sketch.paragraphs"))
        anchors = texts.select(
            "text_hash", "owner", F.explode("sketch.anchors").alias("bucket")
        )
        distinct_paragraphs = scratch.store(_deduplicate_paragraphs(paragraphs))
        bands = distinct_paragraphs.select("node", F.explode("buckets").alias("bucket"))
        shared_bands = scratch.store(buckets.filter_shared_buckets(bands, scratch))
        candidates = distinct_paragraphs.drop("buckets").join(
            shared_bands.select("node").distinct(), "node"
        )
        shared_anchors = buckets.filter_shared_buckets(anchors, scratch)
        features = scratch.store(
            _extract_candidate_features(
                keyed_docs, candidates, shared_anchors, config, scratch
            )
        )

        spans = _find_long_runs(
            _find_repeated_paragraphs(
                paragraphs, shared_bands, features, config, scratch
            ),
            config,
        )
        spans = spans.unionByName(_find_repeated_windows(features, config, scratch))
        bounds = spans.groupBy("text_hash").agg(
            F.flatten(F.collect_set(F.array("start", "end"))).alias("bounds")
        )
        lengths = texts.select("text_hash", "owner", "sketch.n_words").where(
            F.col("n_words") >= config.min_words
        )
        removals = lengths.join(bounds, "text_hash", "left")
        return materialize(
            removals.withColumnRenamed("text_hash", "document"), "passages"
        )


def _deduplicate_paragraphs(paragraphs: DataFrame) -> DataFrame:
    """Return each distinct paragraph with its buckets and one representative text that contains it."""
    representative = F.min(F.struct("owner", "text_hash", "buckets")).alias("holder")
    return paragraphs.groupBy("node").agg(representative).select("node", "holder.*")


def _extract_candidate_features(
    docs: DataFrame,
    candidates: DataFrame,
    shared_anchors: DataFrame,
    config: PassageDedupConfig,
    scratch: Scratch,
) -> DataFrame:
    """Extract the shingles of candidate paragraphs and the hash and start offset of candidate windows."""
    collisions = candidates.unionByName(
        shared_anchors, allowMissingColumns=True
    ).groupBy("text_hash", "owner")
    candidates_by_text = collisions.agg(
        F.collect_set("node").alias("nodes"), F.collect_set("bucket").alias("anchors")
    )

    def extract_features(
        lines: list[np.ndarray], nodes: np.ndarray, anchors: np.ndarray
    ) -> dict:
        words, nodes = np.concatenate(lines), set(nodes.tolist())
        starts = np.flatnonzero(
            np.isin(minhash.compute_window_anchors(words, config.min_words), anchors)
        )
        shingles = [
            (
                node,
                np.unique(
                    minhash.hash_word_ngrams(words[start:end], config.shingle_words)
                ),
            )
            for node, start, end in _iter_paragraphs(lines)
            if node in nodes
        ]
        windows = minhash.hash_word_ngrams(words, config.min_words)[starts]
        return {
            "window": windows,
            "start": starts.astype(np.int32),
            "paragraphs": shingles,
        }

    @F.arrow_udf(from_arrow_type(_EVIDENCE))
    def extract_features_udf(
        texts: pa.Array, nodes: pa.Array, anchors: pa.Array
    ) -> pa.Array:
        return pa.array(
            map(
                extract_features,
                _iter_text_lines(texts),
                to_numpy_views(nodes),
                to_numpy_views(anchors),
            ),
            _EVIDENCE,
        )

    features = extract_features_udf(_word_hashes_by_line(), "nodes", "anchors").alias(
        "found"
    )
    return docs.join(scratch.store(candidates_by_text), ["text_hash", "owner"]).select(
        "text_hash", "owner", features
    )


def _find_repeated_paragraphs(
    paragraphs: DataFrame,
    bands: DataFrame,
    features: DataFrame,
    config: PassageDedupConfig,
    scratch: Scratch,
) -> DataFrame:
    """Return the ``text_hash`` and word span of each paragraph whose cluster also occurs in an earlier document."""
    shingles = scratch.store(
        features.select(F.inline("found.paragraphs")).dropDuplicates(["node"])
    )
    members = bands.select("bucket", "size", "node")
    is_large = F.col("size") > BLOCK_ROWS
    pruned = _prune_large_buckets(
        members.where(is_large), shingles, config.similarity, scratch
    )
    members = (
        _deduplicate_buckets(members.where(~is_large), scratch)
        .unionByName(pruned)
        .join(shingles, "node")
    )
    compare = partial(minhash.jaccard_at_least, similarity=config.similarity)
    edges = buckets.build_spanning_edges(members, compare, scratch, BLOCK_ROWS)
    clustered = paragraphs.join(connected_components(edges, scratch), "node", "left")
    clustered = clustered.select(
        "text_hash",
        "owner",
        "start",
        "end",
        F.coalesce("component", "node").alias("cluster"),
    )
    return _find_later_occurrences(scratch.store(clustered), "cluster", scratch)


def _find_long_runs(duplicates: DataFrame, config: PassageDedupConfig) -> DataFrame:
    """Return the ``text_hash`` and word span of each run of adjacent paragraphs with at least ``min_words`` words.

    Blank lines do not break a run.
    """
    spans = duplicates.groupBy("text_hash").agg(
        F.collect_list(F.struct("start", "end")).alias("spans")
    )
    runs = spans.select("text_hash", F.inline(merge_spans(F.col("spans"))))
    return runs.where(F.col("end") - F.col("start") >= config.min_words)


def _deduplicate_buckets(members: DataFrame, scratch: Scratch) -> DataFrame:
    """Keep one bucket per set of members. Near-duplicates collide in most bands but only need to be compared once."""
    node_lists = members.groupBy("bucket", "size").agg(
        F.sort_array(F.collect_list("node")).alias("nodes")
    )
    distinct_buckets = node_lists.groupBy("nodes", "size").agg(
        F.min("bucket").alias("bucket")
    )
    return scratch.store(
        distinct_buckets.select("bucket", "size", F.explode("nodes").alias("node"))
    )


def _prune_large_buckets(
    members: DataFrame, shingles: DataFrame, similarity: float, scratch: Scratch
) -> DataFrame:
    """Drop members of large buckets that cannot reach the similarity threshold with any other member.

    Large buckets often come from many different paragraphs quoting the same passage. The shingles unique to a
    paragraph put an upper bound on its similarity to all the others.
    """
    candidates = shingles.join(members, "node", "left_semi")
    exploded = candidates.select(
        "node",
        F.size("features").alias("length"),
        F.explode("features").alias("shingle"),
    )
    stats = exploded.groupBy("shingle").agg(
        F.count("*"), F.min("node"), F.min("length")
    )
    unique = (
        stats.toDF("shingle", "holders", "node", "length")
        .where("holders = 1")
        .groupBy("node", "length")
        .count()
    )
    dissimilar = scratch.store(
        unique.where((F.col("length") - F.col("count")) / F.col("length") < similarity)
    )
    return buckets.filter_shared_buckets(
        scratch.store(members.join(dissimilar, "node", "left_anti").drop("size")),
        scratch,
    )


def _find_repeated_windows(
    features: DataFrame, config: PassageDedupConfig, scratch: Scratch
) -> DataFrame:
    """Return the ``text_hash`` and word span of each window that also occurs in an earlier document."""
    windows = features.select(
        "text_hash", "owner", F.inline(F.arrays_zip("found.window", "found.start"))
    )
    return _find_later_occurrences(
        windows.withColumn("end", F.col("start") + config.min_words), "window", scratch
    )


def _find_later_occurrences(
    occurrences: DataFrame, key: str, scratch: Scratch
) -> DataFrame:
    owners = occurrences.groupBy(key).agg(
        F.min("owner").alias("first"), F.max("owner").alias("last")
    )
    shared_keys = scratch.store(owners.where("first < last").drop("last"))
    return scratch.store(
        occurrences.join(shared_keys, key)
        .where("owner > first")
        .select("text_hash", "start", "end")
    )


def _word_hashes_by_line() -> Column:
    def hash_words(line: Column) -> Column:
        return F.transform(split_on_whitespace(line), lambda word: F.xxhash64(word))

    return F.transform(F.split(text_or_empty(), "\n"), hash_words)


def _iter_text_lines(texts: pa.ListArray) -> Iterator[list[np.ndarray]]:
    lines = to_numpy_views(texts.values)
    offsets = texts.offsets.to_numpy().tolist()
    return (lines[start:end] for start, end in zip(offsets, offsets[1:]))


def _iter_paragraphs(lines: list[np.ndarray]) -> Iterator[tuple[int, int, int]]:
    """Yield the hash and word span of each non-blank line."""
    start = 0
    for line in lines:
        if len(line):
            yield xxhash.xxh64_intdigest(line) - 2**63, start, start + len(line)
        start += len(line)


def _compute_sketch(config: PassageDedupConfig) -> Column:
    banding = minhash.Banding.tuned(config.similarity, config.recall, config.max_hashes)

    def sketch_text(lines: list[np.ndarray]) -> dict:
        words = np.concatenate(lines)
        overlap = config.shingle_words - 1
        shingles = minhash.hash_word_ngrams(words, config.shingle_words)
        paragraphs = [
            (
                node,
                start,
                end,
                (
                    banding.keys(shingles[start : end - overlap])
                    if end - start > overlap
                    else []
                ),
            )
            for node, start, end in _iter_paragraphs(lines)
        ]
        anchors = np.unique(minhash.compute_window_anchors(words, config.min_words))
        return {"n_words": len(words), "anchors": anchors, "paragraphs": paragraphs}

    @F.arrow_udf(from_arrow_type(_SKETCH))
    def sketch_udf(texts: pa.Array) -> pa.Array:
        return pa.array(map(sketch_text, _iter_text_lines(texts)), _SKETCH)

    return sketch_udf(_word_hashes_by_line())


def _remove_spans(bounds: Column) -> Column:
    """Remove word spans from ``text``. ``bounds`` alternates start and end offsets; if it is null, so is the result."""

    def remove_from_text(text: str | None, word_bounds: np.ndarray) -> dict | None:
        if text is None:
            return None
        word_starts = [
            word.start() for word in re.finditer(NON_WHITESPACE_PATTERN, text, re.ASCII)
        ] + [len(text)]
        start_counts, end_counts = (
            np.bincount(word_bounds[side::2], minlength=len(word_starts))
            for side in (0, 1)
        )
        is_removed = np.cumsum(start_counts - end_counts) > 0
        char_bounds = [
            word_starts[index]
            for index in np.flatnonzero(np.diff(is_removed, prepend=False))
        ]
        retained_spans = zip([0, *char_bounds[1::2]], [*char_bounds[::2], len(text)])
        return {
            "text": "".join(text[start:end] for start, end in retained_spans),
            "n_removed_words": is_removed.sum(),
            "removed_spans": list(zip(char_bounds[::2], char_bounds[1::2])),
        }

    @F.arrow_udf(from_arrow_type(_CUT))
    def remove_spans_udf(texts: pa.Array, word_bounds: pa.Array) -> pa.Array:
        return pa.array(
            map(
                remove_from_text,
                (text.as_py() for text in texts),
                to_numpy_views(word_bounds),
            ),
            _CUT,
        )

    return remove_spans_udf(F.when(bounds.isNotNull(), F.col("text")), bounds)
