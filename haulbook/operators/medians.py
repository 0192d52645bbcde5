"""Exact medians for groups of any size.

Spark's built-in exact median holds all values of a group in one task. This module first uses a mergeable
quantile sketch to bracket each group's median, with a guaranteed rank error. It then counts the values below
the bracket and ranks only the distinct values inside it. Large brackets are narrowed iteratively by a factor
of about 250 per scan, so three sketch passes are enough for a group of a trillion rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from haulbook.operators.joins import join_lookup
from haulbook.sources.workspace import materialize

# Number of equal quantile steps at which the sketch is queried. The rank error is a quarter of a step.
QUANTILE_STEPS = 1000
SKETCH_ACCURACY = 4 * QUANTILE_STEPS
# Maximum number of rows per group strictly inside the bracket when the values are ranked.
BRACKET_ROWS = 1_000_000

_LOWER_RANK = "((_rows + 1) DIV 2)"
_UPPER_RANK = "(_rows DIV 2 + 1)"


def exact_medians(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    output_col: str,
    max_bracket_rows: int = BRACKET_ROWS,
) -> DataFrame:
    """Compute the exact median of the non-null values per key, averaging the two middle values for even counts."""
    values = df.select(*keys, F.col(value_col).cast("double").alias("_value")).filter(
        "_value IS NOT NULL"
    )
    bracketed = values.withColumns(
        {"_low": F.lit(float("-inf")), "_high": F.lit(float("inf"))}
    )
    estimated_rows = None
    while estimated_rows is None or estimated_rows > max_bracket_rows:
        brackets = materialize(_narrow_brackets(bracketed, keys), "median-brackets")
        if estimated_rows is None:
            estimated_rows = brackets.agg(F.max("_rows")).first()[0] or 0
        estimated_rows = estimated_rows * 4 // QUANTILE_STEPS
        bracketed = join_lookup(
            values, brackets.drop("_rows"), keys, "inner", null_safe=True
        )
    return _rank_within_brackets(bracketed, keys, output_col)


def _narrow_brackets(bracketed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Narrow each bracket using a quantile sketch of the values strictly between its bounds.

    Values equal to a bound are counted but not sketched, so ties cannot stop the bracket from shrinking. Each
    bound moves to the quantile one full step beyond the median rank, or is unchanged if no such quantile exists.
    """
    in_bracket = "_value > _low AND _value < _high"
    probabilities = ", ".join(
        f"{step / QUANTILE_STEPS}D" for step in range(QUANTILE_STEPS + 1)
    )
    sketches = bracketed.groupBy(*keys, "_low", "_high").agg(
        F.count("*").alias("_rows"),
        F.expr("count_if(_value <= _low) AS _before"),
        F.expr(f"count_if({in_bracket}) AS _inside"),
        F.expr(
            f"percentile_approx(IF({in_bracket}, _value, NULL), array({probabilities}), {SKETCH_ACCURACY}) AS _steps"
        ),
    )
    low_index = f"least(floor(try_divide(({_LOWER_RANK} - _before - 1) * {QUANTILE_STEPS}, _inside)) - 1, {QUANTILE_STEPS})"
    high_index = f"greatest(ceil(try_divide(({_UPPER_RANK} - _before + 1) * {QUANTILE_STEPS}, _inside)) + 1, 0)"
    return sketches.select(
        *keys,
        "_rows",
        F.expr(f"coalesce(get(_steps, try_cast({low_index} AS INT)), _low) AS _low"),
        F.expr(f"coalesce(get(_steps, try_cast({high_index} AS INT)), _high) AS _high"),
    )


def _rank_within_brackets(
    bracketed: DataFrame, keys: Sequence[str], output_col: str
) -> DataFrame:
    """Compute the median by ranking values clamped to the bracket. Clamping does not affect the middle values."""
    clamped = F.least(F.greatest("_value", "_low"), "_high").alias("_value")
    value_counts = bracketed.groupBy(*keys, clamped).agg(F.count("*").alias("_copies"))
    rank_window = Window.partitionBy(*keys).orderBy("_value")
    ranked = value_counts.withColumns(
        {
            "_last_rank": F.sum("_copies").over(rank_window),
            "_rows": F.sum("_copies").over(
                rank_window.rowsBetween(
                    Window.unboundedPreceding, Window.unboundedFollowing
                )
            ),
        }
    )
    lower, upper = (
        f"min(_value) FILTER (WHERE _last_rank >= {rank})"
        for rank in (_LOWER_RANK, _UPPER_RANK)
    )
    return ranked.groupBy(*keys).agg(
        F.expr(f"({lower} + {upper}) / 2").alias(output_col)
    )
