"""Equi-joins that handle skewed join keys.

A side is broadcast only after a size check. Above the broadcast limit, the join shuffles and hot keys are salted
across tasks. Statistics only select the join strategy. The join still reads the original inputs and is correct
for any data in them, so a view over it stays up to date.

Inputs below Spark's ``spark.sql.autoBroadcastJoinThreshold`` are too small to be worth measuring. The other
thresholds are also session settings:

``spark.haulbook.join.broadcastBytes``
    The maximum total size of a side's values for it to be broadcast.
``spark.haulbook.join.broadcastRows``
    The maximum row count of a measured side for it to be broadcast.
``spark.haulbook.join.hotKeyRows``
    A key is hot if the product of its row counts across all sides reaches this threshold.
"""

import math
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from haulbook.sources.sizes import (
    estimated_bytes,
    file_count,
    first_file,
    input_bytes,
    get_numeric_setting,
)
from haulbook.sources.splits import SHUFFLE_PARTITIONS

BROADCAST_BYTES = ("spark.haulbook.join.broadcastBytes", "32m")
BROADCAST_ROWS = ("spark.haulbook.join.broadcastRows", "1000000")
HOT_KEY_ROWS = ("spark.haulbook.join.hotKeyRows", "20000")
SMALL_INPUT_BYTES = ("spark.sql.autoBroadcastJoinThreshold", "10m")

# Lookups up to this size on disk are broadcast without a row count.
UNCOUNTED_BYTES = 1 << 20
# Only the largest hot keys are salted. Any other key holds under 1/1000 of the rows and is joined unsalted.
MAX_HOT_KEYS = 1000
# Expected number of sampled rows for a key at the hot-key threshold, when only one side is checked for skew.
SAMPLED_ROWS_PER_HOT_KEY = 200
# Number of 64-bit words per block in the bitmap of a file's matching rows.
WORDS_PER_BLOCK = 32

_FILTERING_JOINS = ("left_semi", "left_anti")
_JOIN_TYPES = ("inner", "left", *_FILTERING_JOINS)


class SizeEstimate(NamedTuple):
    """Upper bounds on the row count and total value bytes of one side of a join."""

    rows: int
    value_bytes: int


def size_aggregates(columns: Sequence[str]) -> tuple[Column, Column]:
    """Return aggregate expressions that compute the ``SizeEstimate`` of these columns during an existing scan."""
    return F.count("*"), F.coalesce(
        F.sum(F.octet_length(F.struct(*columns).cast("string"))), F.lit(0)
    )


class _HotKeys(NamedTuple):
    """Hot keys with their salt bucket count per side (``_ways``), and whether each side is split into buckets."""

    keys: DataFrame
    is_dealt: list[bool]


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "left",
    *,
    null_safe: bool = False,
    size: SizeEstimate | None = None,
    unique_left: bool = False,
    key_source: DataFrame | None = None,
    row_key: Sequence[str] = (),
) -> DataFrame:
    """Join a lookup table, broadcasting it when it is small enough so that the facts are not shuffled.

    Unless ``size`` is provided or its files are tiny, the lookup is measured before falling back to shuffling
    a large input. See ``skew_join`` for the other options.
    """
    if (small_lookup := _prepare_small_lookup(facts, lookup, size)) is not None:
        return equi_join(facts, small_lookup, on, how, null_safe)
    return skew_join(
        facts,
        [lookup],
        on,
        how,
        null_safe=null_safe,
        unique_left=unique_left,
        key_source=key_source,
        row_key=row_key,
    )


def filter_scan(
    scan: DataFrame,
    keys: DataFrame,
    on: Sequence[str],
    how: str,
    *,
    null_safe: bool = False,
    size: SizeEstimate | None = None,
    unique_left: bool = False,
) -> DataFrame:
    """Filter a wide Parquet scan with a semi or anti join. Its files must not change while the result is in use.

    If ``keys`` is too large to broadcast, it is joined to only the scan's key columns. The matches are broadcast as a
    bitmap with one bit per row, so the other columns are shuffled only if the bitmap also exceeds the limit. See
    ``join_lookup`` for the options.
    """
    if how not in _FILTERING_JOINS:
        raise ValueError(
            f"a {how} join is no filter; choose from {', '.join(_FILTERING_JOINS)}"
        )
    if (small_lookup := _prepare_small_lookup(scan, keys, size)) is not None:
        return equi_join(scan, small_lookup, on, how, null_safe)
    block_rows = 64 * WORDS_PER_BLOCK
    block_bytes = 8 * WORDS_PER_BLOCK + len(first_file(scan))
    num_files = file_count(scan)
    if not num_files or (
        scan.count() // block_rows + num_files
    ) * block_bytes > get_numeric_setting(scan, BROADCAST_BYTES):
        return skew_join(
            scan, [keys], on, how, null_safe=null_safe, unique_left=unique_left
        )

    indexed_scan = scan.selectExpr(
        "*", "_metadata.file_path AS _path", "_metadata.row_index AS _row"
    )
    indexed_keys = indexed_scan.select(*on, "_path", "_row")
    matches = skew_join(
        indexed_keys,
        [keys],
        on,
        "left_semi",
        null_safe=null_safe,
        unique_left=unique_left,
        row_key=["_path", "_row"],
    )
    block = F.expr(f"_row DIV {block_rows}")
    word = f"int(_row % {block_rows} DIV 64)"
    bit = "int(_row % 64)"
    word_exprs = (
        f"bit_or(IF({word} = {i}, shiftleft(1L, {bit}), 0L))"
        for i in range(WORDS_PER_BLOCK)
    )
    bitmaps = matches.groupBy("_path", block.alias("_block")).agg(
        F.expr(f"array({', '.join(word_exprs)}) AS _marks")
    )
    joined = indexed_scan.withColumn("_block", block).join(
        F.broadcast(bitmaps), ["_path", "_block"], "left"
    )
    is_match = F.expr(f"coalesce(getbit(_marks[{word}], {bit}), 0) = 1")
    return joined.filter(is_match if how == "left_semi" else ~is_match).select(
        *scan.columns
    )


def skew_join(
    left: DataFrame,
    right_dfs: Sequence[DataFrame],
    on: Sequence[str],
    how: str = "left",
    *,
    null_safe: bool = False,
    unique_left: bool = False,
    unique_rights: bool = False,
    key_source: DataFrame | None = None,
    row_key: Sequence[str] = (),
) -> DataFrame:
    """Join ``left`` to each of ``right_dfs`` on the same columns, salting hot keys and shuffling each side once.

    On each side, a hot key's rows are split into buckets, with more buckets for more rows. Each combination
    of buckets gets its own salt, to which those buckets are replicated. All other keys are joined unsalted.

    Args:
        null_safe: Whether null keys match each other.
        unique_left: Whether ``left`` has one row per key, so only duplicates on the right can make a key hot.
        unique_rights: Whether the right sides have one row per key, so hot-key detection can skip them.
        key_source: A table that is cheaper to scan than ``left`` and has the same hot keys.
        row_key: Columns that uniquely identify the rows of ``left``, which makes salting cheaper.
    """
    if how not in _JOIN_TYPES:
        raise ValueError(
            f"cannot balance a {how} join; choose from {', '.join(_JOIN_TYPES)}"
        )
    if not null_safe:
        right_dfs = [right.dropna(subset=list(on)) for right in right_dfs]
    rights_to_check = [] if unique_rights or how in _FILTERING_JOINS else right_dfs
    is_small = _all_inputs_small(left, *right_dfs)
    # With three or more sides, even small inputs can fan out into a large result.
    skip_salting = (is_small and len(rights_to_check) < 2) or (
        unique_left and not rights_to_check
    )
    hot_keys = (
        None
        if skip_salting
        else _find_hot_keys(
            [left if key_source is None else key_source, *rights_to_check], on
        )
    )
    if hot_keys is None:
        # Without the hints, Spark would underestimate a narrow projection of a large table and broadcast it.
        hinted_dfs = (right if is_small else right.hint("merge") for right in right_dfs)
        return reduce(
            lambda acc, right: equi_join(acc, right, on, how, null_safe),
            hinted_dfs,
            left,
        )

    joined = _add_salt(left, 0, hot_keys, on, row_key)
    if rights_to_check:
        # Pin the partition count, or AQE would coalesce the partitions based on input size alone.
        joined = joined.repartition(
            get_numeric_setting(left, SHUFFLE_PARTITIONS), *on, "_salt"
        )
    for side, right in enumerate(right_dfs, start=1):
        has_extra_replicas = (
            how == "left" and bool(rights_to_check) and hot_keys.is_dealt[side]
        )
        if has_extra_replicas:
            right = _pad_missing_keys(
                right, hot_keys.keys.filter(f"_ways[{side}] > 1").select(*on)
            )
        salted = (
            _add_salt(right, side, hot_keys, on)
            .drop("_ways")
            .withColumn("_matched", F.lit(True))
        )
        joined = equi_join(joined, salted.hint("merge"), [*on, "_salt"], how, null_safe)
        if has_extra_replicas:
            # A split key always matches in at least one bucket, so drop replicas that joined to an empty bucket.
            joined = joined.filter(f"_matched OR coalesce(_ways[{side}], 1) = 1")
        joined = joined.drop("_matched")
    return joined.drop("_ways", "_salt")


def equi_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str, null_safe: bool
) -> DataFrame:
    """Join on shared column names, keeping only the left side's copy of each join key."""
    if not null_safe:
        return left.join(right, list(on), how)
    renames = {key: f"_right_{key}" for key in on}
    condition = F.expr(
        " AND ".join(f"`{key}` <=> `{right_key}`" for key, right_key in renames.items())
    )
    return left.join(right.withColumnsRenamed(renames), condition, how).drop(
        *renames.values()
    )


def _prepare_small_lookup(
    facts: DataFrame, lookup: DataFrame, size: SizeEstimate | None
) -> DataFrame | None:
    """Return the lookup, with a broadcast hint if needed, or ``None`` if it is too large to broadcast."""
    is_tiny = estimated_bytes(lookup) <= min(
        UNCOUNTED_BYTES, get_numeric_setting(facts, BROADCAST_BYTES)
    )
    if not is_tiny and _all_inputs_small(facts, lookup):
        return lookup
    return F.broadcast(lookup) if is_tiny or _fits_broadcast(lookup, size) else None


def _all_inputs_small(*dfs: DataFrame) -> bool:
    max_bytes = get_numeric_setting(dfs[0], SMALL_INPUT_BYTES)
    return all(input_bytes(df) <= max_bytes for df in dfs)


def _fits_broadcast(df: DataFrame, size: SizeEstimate | None) -> bool:
    num_rows, value_bytes = size or df.agg(*size_aggregates(["*"])).first()
    return num_rows <= get_numeric_setting(
        df, BROADCAST_ROWS
    ) and value_bytes <= get_numeric_setting(df, BROADCAST_BYTES)


def _find_hot_keys(sides: Sequence[DataFrame], on: Sequence[str]) -> _HotKeys | None:
    """Detect hot keys and embed them as a plan literal, so all sides use the same list even after a task retry."""
    threshold = get_numeric_setting(sides[0], HOT_KEY_ROWS)
    side_ids = range(len(sides))
    keys = reduce(
        DataFrame.unionByName,
        (sides[side].select(*on, F.lit(side).alias("_side")) for side in side_ids),
    )
    # Sample only when checking a single side, because small counts on several sides can have a large product.
    fraction = (
        min(1.0, SAMPLED_ROWS_PER_HOT_KEY / threshold) if len(sides) == 1 else 1.0
    )
    counts = F.array(
        *(
            F.greatest(F.count_if(F.col("_side") == side) / fraction, F.lit(1))
            for side in side_ids
        )
    )
    join_rows = math.prod(F.col("_counts")[side] for side in side_ids)
    num_salts = F.least(
        4 * join_rows / threshold,
        F.lit(8 * get_numeric_setting(sides[0], SHUFFLE_PARTITIONS)),
    )
    bucket_counts = F.transform(
        "_counts",
        lambda count: F.round(
            F.pow(num_salts, F.try_divide(F.log(count), F.log(join_rows)))
        ),
    )
    hot_keys_df = (
        keys.sample(fraction, seed=0)
        .groupBy(*on)
        .agg(counts.alias("_counts"))
        .filter(join_rows >= threshold)
        .orderBy(join_rows.desc())
        .limit(MAX_HOT_KEYS)
        .select(*on, bucket_counts.cast("array<int>").alias("_ways"))
    )
    summary_exprs = (
        "to_json(collect_list(struct(*)))",
        *(f"bool_or(_ways[{side}] > 1)" for side in side_ids),
    )
    hot_keys_json, *is_split = hot_keys_df.selectExpr(*summary_exprs).first()
    if not any(is_split):
        return None
    literal = F.inline(F.from_json(F.lit(hot_keys_json), ArrayType(hot_keys_df.schema)))
    return _HotKeys(
        hot_keys_df.sparkSession.range(1, numPartitions=1).select(literal), is_split
    )


def _pad_missing_keys(right: DataFrame, keys: DataFrame) -> DataFrame:
    """Add a null row for each key missing from ``right``, which does not affect a left join. ``keys`` must be small."""
    matched_keys = equi_join(
        right.select(keys.columns),
        F.broadcast(keys),
        keys.columns,
        "left_semi",
        null_safe=True,
    )
    missing_keys = equi_join(
        keys,
        F.broadcast(matched_keys.distinct()),
        keys.columns,
        "left_anti",
        null_safe=True,
    )
    return right.unionByName(missing_keys, allowMissingColumns=True)


def _add_salt(
    df: DataFrame,
    side: int,
    hot_keys: _HotKeys,
    on: Sequence[str],
    row_key: Sequence[str] = (),
) -> DataFrame:
    """Add ``_salt``, a mixed-radix number with one digit per join side.

    Each row is assigned to one bucket on its own side and replicated across all buckets of the other sides.
    """
    tagged = equi_join(df, F.broadcast(hot_keys.keys), on, "left", null_safe=True)
    bucket_counts = [
        f"coalesce(get(_ways, {i}), 1)"
        for i in range(max(len(hot_keys.is_dealt), side + 1))
    ]
    if row_key:
        bucket_key = F.xxhash64(*row_key)
    elif side < len(hot_keys.is_dealt) and hot_keys.is_dealt[side]:
        # Duplicate rows differ only by position. Sort first so bucket assignment is deterministic on task retry.
        row_hash = F.when(F.expr(f"{bucket_counts[side]} > 1"), F.xxhash64(*df.columns))
        tagged = tagged.sortWithinPartitions(row_hash.asc_nulls_last())
        bucket_key = F.monotonically_increasing_id() + F.spark_partition_id()
    else:
        bucket_key = F.lit(0)
    radix, lower_size, upper_size = bucket_counts[side], *(
        f"({' * '.join(['1', *factors])})"
        for factors in (bucket_counts[:side], bucket_counts[side + 1 :])
    )
    return (
        tagged.withColumn("_turn", bucket_key)
        .withColumn(
            "_copy", F.expr(f"explode(sequence(0, {lower_size} * {upper_size} - 1))")
        )
        .withColumn(
            "_salt",
            F.expr(
                f"(_copy DIV {lower_size} * {radix} + pmod(_turn, {radix})) * {lower_size} + _copy % {lower_size}"
            ),
        )
        .drop("_turn", "_copy")
    )
