"""Benchmark contamination detection with a prefix-filtered set join, using only built-in Spark functions.

Each window of a benchmark item is a set of shingles with their offsets. A document span that matches all but ``k``
of them must contain one of the ``k + 1`` that are rarest in the corpus, so only that prefix is joined. The shingle's
offset aligns the window with the document. Candidates where the full window fits within the document are then
verified against the actual words.

The benchmark is broadcast in size-bounded blocks, so corpus words are never shuffled. Windows shared by many items,
such as a common prompt, are deduplicated before matching. Item ids are joined back afterwards, per document.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haulbook.llm.corpus import (
    BROADCAST_BLOCK_BYTES,
    document_key,
    probe_in_blocks,
    unique_column_name,
    join_document_results,
)
from haulbook.llm.expressions import (
    extract_all_matches,
    covered_length,
    lower_ascii,
    merge_spans,
    text_or_empty,
)
from haulbook.sources.workspace import Scratch, materialize

# Runs of ASCII alphanumerics and non-ASCII characters.
WORD_PATTERN = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"


@dataclass(frozen=True)
class MatchConfig:
    """Settings for matching benchmark items against documents.

    Attributes:
        window_words: Sliding window size in words. A shorter item forms a single window.
        shingle_words: Shingle size in words. A shorter window forms a single shingle.
        containment: Fraction of a window's shingles that must match at the same offsets. 1 requires an exact match.
        block_bytes: Maximum size of each broadcast block of the benchmark index.
    """

    window_words: int = 10
    shingle_words: int = 3
    containment: float = 1.0
    block_bytes: int = BROADCAST_BLOCK_BYTES

    def __post_init__(self) -> None:
        if (
            min(self.window_words, self.shingle_words) < 1
            or not 0 < self.containment <= 1
        ):
            raise ValueError(
                "windows and shingles need at least one word, and containment must be in (0, 1]"
            )


def mark_contamination(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Add ``n_words``, ``n_hit`` (words covered by a matched window) and the sorted ``item_ids`` that matched.

    Also adds ``hit_spans``: runs of matched words, as zero-based ``start`` and exclusive ``end`` word offsets.

    Matching is ASCII case-insensitive. Null or wordless documents have no words or hits, and null or wordless items
    have no windows. Items with a null id produce hits but are not listed. Duplicate items count once, and duplicate
    documents get identical results. Existing columns with these four names are overwritten.
    """
    hits = _find_hits(docs, benchmark, config)

    def build_hit_columns(result: Column) -> dict[str, Column]:
        array_columns = {
            name: F.coalesce(result[name], F.array())
            for name in ("item_ids", "hit_spans")
        }
        return {"n_hit": F.zeroifnull(result["n_hit"]), **array_columns}

    with_counts = docs.withColumn(
        "n_words", F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long")
    )
    return join_document_results(with_counts, hits, build_hit_columns)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the rows that ``mark_contamination`` would flag, leaving the rest unchanged."""
    key = unique_column_name(docs, "_key")
    with Scratch(docs.sparkSession, "decontamination") as scratch:
        occurrences = _find_occurrences(
            docs,
            _deduplicate_windows(_build_item_windows(benchmark, config)),
            config,
            scratch,
        )
        hits = materialize(
            occurrences.select(F.col("document").alias(key)).distinct(), "contaminated"
        )
    return docs.withColumn(key, document_key()).join(hits, key, "left_anti").drop(key)


def _find_hits(docs: DataFrame, benchmark: DataFrame, config: MatchConfig) -> DataFrame:
    """Return ``document``, ``n_hit``, ``item_ids`` and ``hit_spans`` for each contaminated document."""
    with Scratch(docs.sparkSession, "decontamination") as scratch:
        item_windows = scratch.store(_build_item_windows(benchmark, config))
        windows = scratch.store(_deduplicate_windows(item_windows))
        items = scratch.store(
            item_windows.join(windows, "window").select("owners", "item_id").distinct()
        )
        occurrences = _find_occurrences(docs, windows, config, scratch)

        spans = F.collect_set(F.struct("start", "end"))
        doc_spans = occurrences.groupBy("document").agg(
            merge_spans(spans).alias("hit_spans")
        )
        matched_items = (
            occurrences.select("document", "owners").distinct().join(items, "owners")
        )
        doc_items = matched_items.groupBy("document").agg(
            F.sort_array(F.collect_set("item_id")).alias("item_ids")
        )
        hits = doc_spans.withColumn("n_hit", covered_length(F.col("hit_spans"))).join(
            doc_items, "document"
        )
        return materialize(hits, "contaminated")


def _find_occurrences(
    docs: DataFrame, windows: DataFrame, config: MatchConfig, scratch: Scratch
) -> DataFrame:
    """Return ``document``, the window's ``owners`` and the word span for every occurrence of a window."""
    shingles = scratch.store(_build_window_shingles(windows, config))
    widths = sorted(row[0] for row in shingles.select("width").distinct().collect())
    corpus_shingles = _build_corpus_shingles(docs, widths or [config.shingle_words])
    frequencies = probe_in_blocks(
        scratch.store(shingles.select("token").distinct()),
        lambda block: corpus_shingles.join(block, "token", "left_semi")
        .groupBy("token")
        .count(),
        scratch,
        config.block_bytes,
    )
    return probe_in_blocks(
        scratch.store(_select_prefix_shingles(shingles, frequencies)),
        lambda block: _verify_candidates(corpus_shingles.join(block, "token"), config),
        scratch,
        config.block_bytes,
    )


def _extract_words() -> Column:
    return extract_all_matches(lower_ascii(text_or_empty()), WORD_PATTERN)


def _shingle_hash(words: Column, start: Column, width: int) -> Column:
    """Hash the shingle at ``start``. Out-of-bounds words are null, which ``xxhash64`` ignores."""
    return F.xxhash64(*(F.get(words, start + i) for i in range(width)))


def _start_positions(words: Column, width: int) -> Column:
    return F.sequence(F.lit(0), F.greatest(F.size(words) - width, F.lit(0)))


def _build_item_windows(benchmark: DataFrame, config: MatchConfig) -> DataFrame:
    """Return the distinct (``item_id``, ``window``) pairs."""
    words = F.col("words")
    return (
        benchmark.select("item_id", _extract_words().alias("words"))
        .filter(F.size(words) > 0)
        .withColumn("start", F.explode(_start_positions(words, config.window_words)))
        .select(
            "item_id",
            F.slice(words, F.col("start") + 1, config.window_words).alias("window"),
        )
        .distinct()
    )


def _deduplicate_windows(item_windows: DataFrame) -> DataFrame:
    """Return each distinct ``window`` with ``owners``, a 128-bit digest of its item ids that avoids collecting them."""
    halves = (
        F.bit_xor(F.xxhash64(F.lit(half), "item_id")).alias(half)
        for half in ("high", "low")
    )
    return item_windows.groupBy("window").agg(F.struct(*halves).alias("owners"))


def _build_window_shingles(windows: DataFrame, config: MatchConfig) -> DataFrame:
    """Explode windows into one row per shingle, with each window's total and required shingle counts."""
    window = F.col("window")
    offsets = _start_positions(window, config.shingle_words)
    return windows.withColumns(
        {"offset": F.explode(offsets), "shingles": F.size(offsets)}
    ).withColumns(
        {
            "token": _shingle_hash(window, F.col("offset"), config.shingle_words),
            "width": F.least(F.size(window), F.lit(config.shingle_words)),
            "required": F.greatest(
                F.ceil(F.round(F.col("shingles") * config.containment, 9)), F.lit(1)
            ),
        }
    )


def _build_corpus_shingles(docs: DataFrame, widths: list[int]) -> DataFrame:
    """Emit shingles of each width at every position. Pipelined into a broadcast join, they are never materialized."""
    words = F.col("words")
    position = F.col("position")
    hashes = [_shingle_hash(words, position, width) for width in widths]
    return (
        docs.select(document_key().alias("document"), _extract_words().alias("words"))
        .withColumn("position", F.explode(_start_positions(words, min(widths))))
        .withColumn(
            "token", hashes[0] if len(hashes) == 1 else F.explode(F.array(*hashes))
        )
    )


def _select_prefix_shingles(shingles: DataFrame, frequencies: DataFrame) -> DataFrame:
    """Select each window's rarest shingles, one of which any match must contain. Drop those absent from the corpus."""
    rarest_first = Window.partitionBy("window").orderBy(
        F.asc_nulls_first("count"), "token", "offset"
    )
    return (
        shingles.join(frequencies, "token", "left")
        .withColumn("rank", F.row_number().over(rarest_first))
        .filter("rank <= shingles - required + 1 AND count IS NOT NULL")
        .select("token", "offset", "window", "shingles", "required", "owners")
    )


def _verify_candidates(candidates: DataFrame, config: MatchConfig) -> DataFrame:
    """Keep the candidates where the window fits within the document and enough of its shingles match."""
    start = F.col("position") - F.col("offset")
    length = F.size("window")
    n_shingles = F.col("shingles")

    def build_shingles(words: Column) -> Column:
        slices = (
            F.slice(words, i + 1, n_shingles) for i in range(config.shingle_words)
        )
        return F.arrays_zip(F.sequence(F.lit(1), n_shingles), *slices)

    in_bounds = (start >= 0) & (start + length <= F.size("words"))
    overlap = F.array_intersect(
        build_shingles(F.slice("words", start + 1, length)),
        build_shingles(F.col("window")),
    )
    return candidates.filter(
        F.when(in_bounds, F.size(overlap) >= F.col("required"))
    ).select("document", "owners", start.alias("start"), (start + length).alias("end"))
