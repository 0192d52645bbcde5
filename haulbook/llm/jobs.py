"""Jobs that run the corpus operators over full tables with production settings.

The input tables are ``documents`` (``doc_id``, ``text``, ``lang``), ``labels`` (``doc_id``, ``quality``, ``toxic``),
``benchmark`` (``item_id``, ``text``) and ``pages`` (``page_id``, ``url``, ``html``). Each classifier excludes one
fold of the documents from training and flags it as ``held_out`` for evaluation.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulbook.llm import (
    compression_quality,
    decontamination,
    language,
    packing,
    page_archive,
    passages,
    pii,
    quality_rules,
    simhash,
    toxicity,
    warc,
)
from haulbook.llm.pii_formats import PII_FORMATS
from haulbook.sources.workspace import create_scratch_folder

QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.5
TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{os.fspath(folder).rstrip('/')}/{name}.parquet")


def read_training_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Read the labels, excluding the held-out fold."""
    return read_table(spark, folder, "labels").filter(~_label_is_held_out())


def load_word_vocabulary(tokenizer_dir: str | None = None) -> packing.Vocabulary:
    """Return the word-level vocabulary in ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    tokenizer_path = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return packing.Vocabulary(tokenizer_path, END_OF_DOCUMENT_ID, uncased_words=True)


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Add a CRC-32 checksum of each packed piece's token ids."""
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "token_ids",
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize PII per document: counts and a digest for the known formats, plus all spans serialized as a string."""
    spans = F.col("pii_spans")

    def filter_spans(*kinds: str) -> Column:
        return F.filter(spans, lambda span: span["kind"].isin(*kinds))

    def format_spans(span_array: Column) -> Column:
        formatted = F.transform(
            span_array,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(formatted, ",")

    return pii.find_personal_data(read_table(spark, folder, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(fmt.kind)).cast("long").alias(f"n_{fmt.kind}")
            for fmt in PII_FORMATS
        ),
        F.sha2(
            format_spans(filter_spans(*(fmt.kind for fmt in PII_FORMATS))), 256
        ).alias("base_sha256"),
        format_spans(spans).alias("spans"),
    )


def packed_sequences(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 4,096-token sequences and return each piece's position and token id checksum."""
    pieces = packing.pack_documents(
        read_table(spark, folder, "documents"), load_word_vocabulary(tokenizer_dir)
    )
    return with_checksums(pieces).drop("token_ids")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words in each document that match benchmark passages, with a digest of the matched item ids."""
    docs, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    item_ids = F.sort_array(F.col("item_ids").cast("array<string>"))
    return decontamination.mark_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join(item_ids, ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality with the compression classifier."""
    docs = read_table(spark, folder, "documents")
    model = compression_quality.fit_quality(docs, read_training_labels(spark, folder))
    return _select_predictions(
        compression_quality.score_quality(docs, model, "score"), QUALITY_THRESHOLD
    )


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's main metrics, results under the base and current policies, and failure bitmask."""
    rule_results = quality_rules.write_rule_results(
        read_table(spark, folder, "documents")
    )
    base_failed = ~quality_rules.BASE_POLICY.keeps(F.col("failures"))
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    policy_results = quality_rules.apply_policy(rule_results).withColumn(
        "base_failed", base_failed
    )
    return policy_results.select(
        "doc_id", *metric_cols, "base_failed", "kept", "failures", "policy_version"
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity with the character n-gram classifier."""
    docs = read_table(spark, folder, "documents")
    model = toxicity.fit_toxicity(docs, read_training_labels(spark, folder))
    return _select_predictions(
        toxicity.score_toxicity(docs, model, "score"), TOXICITY_THRESHOLD
    )


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Identify each document's language by cross-parsing."""
    docs = read_table(spark, folder, "documents")
    held_out = _in_fold(2, of=4)
    predictions = language.identify_languages(
        docs, language.fit_languages(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        F.col("lang_score").alias("score"),
    )


def archived_pages(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the pages to WARC archives (in scratch space by default), then read them back and index them."""
    manifest = page_archive.write_page_archives(
        read_table(spark, folder, "pages"),
        output or create_scratch_folder(spark, "warc"),
    )
    return page_archive.page_index(warc.read_archives(manifest))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex-encoded SimHash and the minimum id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def deduplicated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages that appear in an earlier document, and report the removed spans."""
    deduplicated = passages.remove_repeated_passages(
        read_table(spark, folder, "documents")
    )
    return deduplicated.select("doc_id", "text", "n_removed_words", "removed_spans")


def _in_fold(fold: int, of: int) -> Column:
    """Return whether ``doc_id`` hashes to ``fold``, where ``of`` is the number of folds. False for a null id."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _label_is_held_out() -> Column:
    return _in_fold(0, of=5)


def _select_predictions(scored: DataFrame, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int")
    return scored.select(
        "doc_id",
        _label_is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )
