"""Skew-resistant per-group operators that avoid shuffling an entire group to a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haulbook.layout import exclude_columns

SLICES_PER_PARTITION = 4
REPEAT_CHUNK_SIZE = 10_000


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Return the row with the highest ``order_by`` per key, breaking ties deterministically on the other columns."""
    row_struct = F.struct(order_by, *exclude_columns(df.columns, *keys, order_by))
    latest = df.groupBy(*keys).agg(F.max(row_struct).alias("_latest"))
    return latest.selectExpr(
        *(f"`{name}`" if name in keys else f"_latest.`{name}`" for name in df.columns)
    )


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank: str,
    size: str,
) -> DataFrame:
    """Return the top ``limit`` rows per group, with a 1-based ``rank`` and the group's total row count in ``size``.

    ``order_by`` must be unique within a group. Each group is hashed into slices that are counted and
    limited independently, so only the top rows of each slice are shuffled to a single task.
    """
    num_slices = SLICES_PER_PARTITION * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    slice_window = Window.partitionBy(*keys, "_slice").orderBy(*order_by)
    group_window = Window.partitionBy(*keys).orderBy(*order_by)
    full_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
    candidates = (
        df.withColumn("_slice", F.pmod(F.xxhash64(*order_by), F.lit(num_slices)))
        .withColumns(
            {
                "_place": F.row_number().over(slice_window),
                "_rows": F.count("*").over(slice_window.rowsBetween(*full_frame)),
            }
        )
        .filter(F.col("_place") <= limit)
    )
    group_size = F.sum(F.when(F.col("_place") == 1, F.col("_rows"))).over(
        group_window.rowsBetween(*full_frame)
    )
    return (
        candidates.withColumns(
            {rank: F.row_number().over(group_window), size: group_size}
        )
        .filter(F.col(rank) <= limit)
        .drop("_slice", "_place", "_rows")
    )


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row the number of times given in ``count_col``, then drop that column.

    Rows are exploded in chunks that are repartitioned across tasks, so a large count never builds a large array.
    """
    chunks = (
        df.filter(F.col(count_col) > 0)
        .withColumn(
            "_done",
            F.expr(f"explode(sequence(0, `{count_col}` - 1, {REPEAT_CHUNK_SIZE}))"),
        )
        .repartition(*df.columns, "_done")
    )
    copy_index = F.expr(
        f"explode(sequence(1, least(`{count_col}` - _done, {REPEAT_CHUNK_SIZE})))"
    )
    return chunks.withColumn("_copy", copy_index).drop(count_col, "_done", "_copy")
