"""Detect and redact PII by bootstrapping context patterns, using only built-in Spark functions.

1. Seed with matches of the well-known formats and any identifiers supplied by the caller.
2. Extract the one or two words before or after each seed or other identifier-like token as its patterns.
3. Score each pattern by weighing its occurrences next to a trusted identifier against all its others in the corpus.
4. Score each identifier as the probability that at least one of its accepted patterns is correct.

The last two steps are repeated so that newly discovered identifiers support further patterns, following Agichtein
and Gravano, "Snowball" (2000). Common words also occur away from identifiers, so they never become patterns.
"""

import codecs
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulbook.llm.corpus import (
    BROADCAST_BLOCK_BYTES,
    document_key,
    probe_in_blocks,
    join_document_results,
)
from haulbook.llm.expressions import extract_all_matches, let, prefix_scan
from haulbook.llm.pii_formats import (
    PII_FORMATS,
    IDENTIFIER_PATTERN,
    PREFILTER_PATTERN,
    find_format_matches,
    find_matches_with_offsets,
)
from haulbook.sources.workspace import Scratch, materialize

PII_KINDS = (*(pii_format.kind for pii_format in PII_FORMATS), "identifier")
_DISCOVERED_RANK = len(PII_FORMATS)
_SPAN_ORDER = ("start", "rank", "end")
_CONTEXT_WORD_PATTERN = r"\p{L}+"


@dataclass(frozen=True)
class BootstrapConfig:
    """Settings for scoring and accepting context patterns.

    Attributes:
        rounds: Maximum number of iterations of pattern and identifier scoring.
        min_support: Minimum number of distinct trusted identifiers per pattern. Duplicate texts do not add support.
        min_confidence: Minimum confidence for a pattern to be accepted.
        unknown_weight: Penalty for a pattern occurrence next to an untrusted identifier, relative to a penalty of 1
            for an occurrence with no identifier.
        block_bytes: Maximum size of each block of the context table that is broadcast to count occurrences.
    """

    rounds: int = 4
    min_support: int = 3
    min_confidence: float = 0.5
    unknown_weight: float = 0.25
    block_bytes: int = BROADCAST_BLOCK_BYTES


def find_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    settings: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Add ``pii_spans``: ``kind``, ``start`` and exclusive ``end`` in code points, ordered by start and then kind.

    Format matches are always included, even when two kinds overlap. Once an identifier is discovered, all its
    occurrences outside those matches are reported with the kind ``identifier``. Null and empty texts have no spans,
    duplicate rows get the same spans, and an existing ``pii_spans`` column is overwritten.

    Args:
        seeds: Additional known identifiers, in a ``value`` column.
    """
    discovered = _discover_identifiers(docs, seeds, settings)
    matched = docs.withColumn("pii_spans", _find_format_spans())
    return join_document_results(
        matched,
        discovered,
        lambda result: {"pii_spans": _combine_spans(F.col("pii_spans"), result)},
    )


def redact_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    settings: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Replace each span that ``find_personal_data`` detects in ``text`` with a placeholder such as ``[EMAIL]``.

    Overlapping spans are merged and labelled with the first span's kind. All rows and other columns are preserved,
    and null texts stay null.
    """

    def redact_text(spans: Column) -> Column:
        return F.when(F.size(spans) > 0, _redact(F.col("text"), spans)).otherwise(
            F.col("text")
        )

    def build_output_columns(discovered: Column) -> dict[str, Column]:
        return {
            "text": let(_combine_spans(_find_format_spans(), discovered), redact_text)
        }

    return join_document_results(
        docs, _discover_identifiers(docs, seeds, settings), build_output_columns
    )


def _discover_identifiers(
    docs: DataFrame, seeds: DataFrame | None, settings: BootstrapConfig
) -> DataFrame:
    """Return the ``spans`` of discovered identifiers, grouped by ``document``."""
    with Scratch(docs.sparkSession, "pii") as scratch:
        mentions = scratch.store(_extract_mentions(docs))
        all_seeds = mentions.filter(F.col("rank") != _DISCOVERED_RANK).select("value")
        if seeds is not None:
            all_seeds = all_seeds.unionByName(seeds.select("value"))
        all_seeds = scratch.store(
            all_seeds.distinct().withColumn("confidence", F.lit(1.0))
        )
        trusted = _bootstrap(
            _build_pattern_graph(docs, mentions, settings, scratch),
            all_seeds,
            settings,
            scratch,
        )
        discovered = mentions.filter(F.col("rank") == _DISCOVERED_RANK).join(
            trusted, "value", "left_semi"
        )
        spans = F.collect_set(F.struct(*_SPAN_ORDER))
        return materialize(
            discovered.groupBy("document").agg(spans.alias("spans")), "identifiers"
        )


def _extract_mentions(docs: DataFrame) -> DataFrame:
    """Extract all format matches and the identifier-like tokens outside them, with their context words."""
    text = F.col("text")
    tokens = F.transform(
        find_matches_with_offsets(text, IDENTIFIER_PATTERN),
        lambda match: match.withField("rank", F.lit(_DISCOVERED_RANK)),
    )
    mentions = let(
        F.sort_array(F.concat(find_format_matches(text), tokens)),
        _drop_overlapping_tokens,
    )
    return (
        docs.filter(text.rlike(PREFILTER_PATTERN))
        .select(document_key().alias("document"), F.inline(mentions))
        .withColumns(
            {
                "before": F.reverse(
                    F.slice(F.reverse(_extract_context_words(F.col("before"))), 1, 2)
                ),
                "after": F.slice(_extract_context_words(F.col("after")), 1, 2),
            }
        )
    )


def _drop_overlapping_tokens(ordered: Column) -> Column:
    """Drop tokens that overlap a format match. Tokens never overlap each other."""

    def filter_mentions(max_ends: Column) -> Column:
        def should_keep(mention: Column, i: Column) -> Column:
            overlaps = (F.get(max_ends, i - 1) > mention["start"]) | (
                F.get(ordered, i + 1)["start"] < mention["end"]
            )
            return (mention["rank"] != _DISCOVERED_RANK) | ~overlaps.eqNullSafe(True)

        return F.filter(ordered, should_keep)

    return let(prefix_scan(ordered["end"], F.greatest), filter_mentions)


def _extract_context_words(text: Column) -> Column:
    return extract_all_matches(F.lower(text), _CONTEXT_WORD_PATTERN)


def _build_pattern_graph(
    docs: DataFrame, mentions: DataFrame, settings: BootstrapConfig, scratch: Scratch
) -> DataFrame:
    """Build edges from each pattern (``side``, ``context``) to each identifier ``value`` it appears with.

    ``mentions`` counts the pair's co-occurrences, and ``occurrences`` counts the context across the corpus.
    """

    def build_pattern(side: str, length: int) -> Column:
        words = F.slice(side, -length if side == "before" else 1, length)
        return F.struct(
            F.lit(side).alias("side"),
            F.when(F.size(side) >= length, F.xxhash64(words)).alias("context"),
        )

    patterns = F.array(
        *(
            build_pattern(side, length)
            for side in ("before", "after")
            for length in (1, 2)
        )
    )
    edges = (
        mentions.select("value", F.inline(patterns))
        .dropna()
        .groupBy("side", "context", "value")
    )
    edges = scratch.store(edges.agg(F.count("*").alias("mentions")))
    supported = (
        edges.groupBy("side", "context")
        .count()
        .filter(F.col("count") >= settings.min_support)
    )
    occurrences = probe_in_blocks(
        scratch.store(supported.select("context").distinct()),
        lambda block: _hash_corpus_contexts(docs)
        .join(block, "context", "left_semi")
        .groupBy("context")
        .count(),
        scratch,
        settings.block_bytes,
    )
    return scratch.store(
        edges.join(occurrences.withColumnRenamed("count", "occurrences"), "context")
    )


def _hash_corpus_contexts(docs: DataFrame) -> DataFrame:
    """Hash every word unigram and bigram in the corpus."""
    next_word = F.get("words", F.col("position") + 1)
    contexts = F.array(
        F.xxhash64("word"), F.when(next_word.isNotNull(), F.xxhash64("word", next_word))
    )
    return (
        docs.select(_extract_context_words(F.col("text")).alias("words"))
        .select("words", F.posexplode_outer("words").alias("position", "word"))
        .select(F.explode(contexts).alias("context"))
    )


def _bootstrap(
    graph: DataFrame, seeds: DataFrame, settings: BootstrapConfig, scratch: Scratch
) -> DataFrame:
    """Return the ``value`` and ``confidence`` of the seeds and of the identifiers matched by accepted patterns."""
    hits = F.sum(F.col("mentions") * F.col("confidence"))
    mentions = F.sum("mentions")
    # Smooth with a pseudocount of one miss so that rare patterns cannot reach full confidence.
    misses = (
        F.greatest(F.max("occurrences") - mentions, F.lit(0))
        + settings.unknown_weight * (mentions - hits)
        + 1
    )
    scores = [
        F.round(hits / (hits + misses), 9).alias("precision"),
        F.count("confidence").alias("support"),
    ]
    is_accepted = (F.col("precision") >= settings.min_confidence) & (
        F.col("support") >= settings.min_support
    )
    trusted, total = seeds, seeds.count()
    for _ in range(settings.rounds):
        scored = (
            graph.join(trusted, "value", "left").groupBy("side", "context").agg(*scores)
        )
        inferred = graph.join(
            scratch.store(scored.filter(is_accepted)), ["side", "context"]
        ).groupBy("value")
        inferred = inferred.agg(
            F.round(1 - F.product(1 - F.col("precision")), 9).alias("confidence")
        )
        trusted = (
            seeds.unionByName(inferred)
            .groupBy("value")
            .agg(F.max("confidence").alias("confidence"))
        )
        trusted = scratch.store(trusted)
        previous_total = total
        total = trusted.agg(F.zeroifnull(F.sum("confidence"))).first()[0]
        if total - previous_total < 1e-3:
            break
    return trusted


def _find_format_spans() -> Column:
    def to_span(match: Column) -> Column:
        return F.struct(*(match[name].alias(name) for name in _SPAN_ORDER))

    text = F.col("text")
    return F.when(
        text.rlike(PREFILTER_PATTERN), F.transform(find_format_matches(text), to_span)
    ).otherwise(F.array())


def _combine_spans(format_spans: Column, discovered: Column) -> Column:
    def label_span(span: Column) -> Column:
        kind = F.lit(list(PII_KINDS))[span["rank"]]
        return F.struct(
            kind.alias("kind"), span["start"].alias("start"), span["end"].alias("end")
        )

    return F.transform(
        F.sort_array(
            F.concat(format_spans, F.coalesce(discovered["spans"], F.array()))
        ),
        label_span,
    )


def _redact(text: Column, spans: Column) -> Column:
    """Replace spans with placeholders. The text is sliced as fixed-width UTF-32 to avoid a scan for each offset."""

    def assemble(encoded: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            # Decoding strips a leading byte order mark, so prepend one to preserve any that belongs to the text.
            bom = F.lit(codecs.BOM_UTF32_BE)
            return F.decode(
                F.concat(bom, F.substring(encoded, 4 * start + 1, 4 * (end - start))),
                "UTF-32",
            )

        def redact_span(span: Column, i: Column) -> Column:
            start = F.zeroifnull(F.get(max_ends, i - 1))
            label = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
            return F.when(
                span["start"] >= start,
                F.concat(slice_text(start, span["start"]), label),
            )

        return F.concat(
            F.array_join(F.transform(spans, redact_span), ""),
            slice_text(F.array_max(max_ends), F.length(text)),
        )

    running_max = prefix_scan(spans["end"], F.greatest)
    return let(
        F.encode(text, "UTF-32"),
        lambda encoded: let(running_max, lambda max_ends: assemble(encoded, max_ends)),
    )
