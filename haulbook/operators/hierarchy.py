"""Map products to finance product groups in the current and legacy hierarchies.

Rows are not deduplicated: a product in two groups, or a duplicate row, yields two rows and is double-counted
in the report. Use ``lookup_key_conflicts`` to list such products before a run.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulbook.config import DEFAULT_CONFIG, ReportConfig
from haulbook.operators.joins import join_lookup

CURRENT_MODEL = "CURRENT"
LEGACY_MODEL = "LEGACY"


def _filter_by_model(df: DataFrame, model: str) -> DataFrame:
    return df.filter(F.col("model") == model)


def _select_assignments(memberships: DataFrame) -> DataFrame:
    return memberships.selectExpr("product_id", "upper(group_name) AS product_group")


def enrich_memberships(
    members: DataFrame, scopes: DataFrame, group_defs: DataFrame
) -> DataFrame:
    """Return the current memberships with their scope type, group name and group owner."""
    current_members = _filter_by_model(members, CURRENT_MODEL).select(
        "product_id", "group_code", "scope_id"
    )
    current_defs = _filter_by_model(group_defs, CURRENT_MODEL).select(
        "group_code", "group_name", "group_owner"
    )
    scoped_members = join_lookup(
        current_members, scopes, ["group_code", "scope_id"], "inner"
    )
    return join_lookup(scoped_members, current_defs, ["group_code"], "inner")


def is_reported_group(config: ReportConfig = DEFAULT_CONFIG) -> Column:
    """Return whether an enriched membership's group matches the configured hierarchy, owner and name prefix."""
    return (
        (F.col("scope_type") == config.hierarchy)
        & (F.col("group_owner") == config.group_owner)
        & F.col("group_name").startswith(config.group_prefix)
    )


def filter_group_scope(
    memberships: DataFrame, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Filter memberships to the groups included in the report."""
    return memberships.filter(is_reported_group(config))


def product_groups(
    members: DataFrame,
    scopes: DataFrame,
    group_defs: DataFrame,
    config: ReportConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Return ``product_id`` and uppercased ``product_group`` from the current hierarchy."""
    return _select_assignments(
        filter_group_scope(enrich_memberships(members, scopes, group_defs), config)
    )


def legacy_members(
    members: DataFrame, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the memberships of the legacy product hierarchy."""
    in_hierarchy = F.col("hierarchy") == config.hierarchy
    return (
        _filter_by_model(members, LEGACY_MODEL)
        .filter(in_hierarchy)
        .select("product_id", "group_code")
    )


def legacy_product_groups(
    members: DataFrame, group_defs: DataFrame, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return ``product_id`` and uppercased ``product_group`` from the legacy hierarchy."""
    legacy_defs = _filter_by_model(group_defs, LEGACY_MODEL).filter(
        (F.col("hierarchy") == config.hierarchy)
        & (F.col("category") == config.legacy_category)
        & F.col("group_name").startswith(config.group_prefix)
    )
    memberships = join_lookup(
        legacy_members(members, config),
        legacy_defs.select("group_code", "group_name"),
        ["group_code"],
        "inner",
    )
    return _select_assignments(memberships)
