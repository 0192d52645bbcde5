"""Plan-based DataFrame size estimates and parsing of the settings used as size thresholds."""

import re

from pyspark.sql import DataFrame


def _plan_bytes(plan) -> int:
    return int(str(plan.stats().sizeInBytes()))


def _plan_leaves(df: DataFrame) -> list:
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return [leaves.apply(index) for index in range(leaves.size())]


def estimated_bytes(df: DataFrame) -> int:
    """Return Spark's upper estimate of the result size: file sizes multiplied across joins, ignoring filters."""
    return _plan_bytes(df._jdf.queryExecution().optimizedPlan())


def input_bytes(df: DataFrame) -> int:
    """Return the total size of the DataFrame's input tables. The result is very large if any size is unknown."""
    return sum(map(_plan_bytes, _plan_leaves(df)))


def stored_bytes(df: DataFrame) -> int:
    """Like ``input_bytes``, but only for stored tables. Checkpointed data has only an estimate, which may be huge."""
    return sum(
        _plan_bytes(leaf)
        for leaf in _plan_leaves(df)
        if leaf.nodeName() in ("LogicalRelation", "HiveTableRelation")
    )


def file_count(df: DataFrame) -> int:
    """Return the number of input files without fetching their paths from the JVM."""
    return len(df._jdf.inputFiles())


def first_file(df: DataFrame) -> str:
    """Return the path of one input file, or an empty string if there are none."""
    return next(iter(df._jdf.inputFiles()), "")


def get_numeric_setting(df: DataFrame, setting: tuple[str, str]) -> int:
    """Read a ``(key, default)`` session setting as an integer. Accepts sizes such as ``64m`` or ``10MB``."""
    raw_value = df.sparkSession.conf.get(*setting)
    match = re.fullmatch(r"(-?[0-9]+)([kmgt]?)b?", raw_value.strip().lower())
    if not match:
        raise ValueError(f"{setting[0]} must be a number or a size, not {raw_value!r}")
    return int(match[1]) * 1024 ** ("", "k", "m", "g", "t").index(match[2])
