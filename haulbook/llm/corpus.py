"""Helpers for joining small result tables to a large corpus."""

import math
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulbook.sources.workspace import Scratch

BROADCAST_BLOCK_BYTES = 128 << 20
# Per-row overhead in a broadcast hash table, excluding the values themselves.
ROW_OVERHEAD_BYTES = 64


def document_key() -> Column:
    """Return a join key that tolerates duplicate or null ids. Rows with the same id and text share a key."""
    return F.struct(F.col("doc_id"), F.xxhash64("text").alias("text_hash"))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_derived_columns(
    docs: DataFrame, value: Column, derive: Callable[[Column], dict[str, Column]]
) -> DataFrame:
    """Add the columns that ``derive`` builds from an expensive expression, evaluating it once per row."""
    temp_col = unique_column_name(docs, "_value")
    return (
        docs.withColumn(temp_col, value)
        .withColumns(derive(F.col(temp_col)))
        .drop(temp_col)
    )


def join_document_results(
    docs: DataFrame,
    results: DataFrame,
    derive: Callable[[Column], dict[str, Column]],
    key: Column | None = None,
) -> DataFrame:
    """Left join ``results`` and add the columns that ``derive`` builds from the result struct (null if unmatched).

    ``results`` must have at most one row per ``document``, which is the ``document_key`` unless ``key`` is given.
    It should be materialized so that Spark can decide whether to broadcast it, and can otherwise split skewed keys.
    """
    key_col = unique_column_name(docs, "_key")
    result_col = unique_column_name(docs, "_found")
    lookup = results.select(
        "document", F.struct(results.drop("document").columns)
    ).toDF(key_col, result_col)
    joined = docs.withColumn(key_col, document_key() if key is None else key).join(
        lookup, key_col, "left"
    )
    return joined.withColumns(derive(F.col(result_col))).drop(key_col, result_col)


def probe_in_blocks(
    table: DataFrame,
    probe: Callable[[DataFrame], DataFrame],
    scratch: Scratch,
    block_bytes: int = BROADCAST_BLOCK_BYTES,
) -> DataFrame:
    """Probe a materialized table of distinct rows with every word of a corpus, without shuffling the words.

    The table is hash-partitioned by its estimated size into blocks of up to roughly ``block_bytes``. ``probe`` is
    called with one broadcast block at a time, and its results are materialized and unioned.
    """
    row_bytes = F.octet_length(F.to_json(F.struct("*"))) + ROW_OVERHEAD_BYTES
    n_blocks = math.ceil((table.agg(F.sum(row_bytes)).first()[0] or 1) / block_bytes)
    block_id = F.pmod(F.xxhash64(*table.columns), F.lit(n_blocks))
    results = (
        scratch.store(probe(F.broadcast(table.filter(block_id == i))))
        for i in range(n_blocks)
    )
    return reduce(DataFrame.unionByName, results)
