"""Enrich delivery items from the hierarchy and mapping tables, and classify their routes.

Every lookup is a left join: unmatched items are kept, and a duplicate lookup key duplicates the item and its measures.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulbook.config import DEFAULT_CONFIG, ReportConfig
from haulbook.functions import routing
from haulbook.layout import ITEM_MEASURES, LINE_KEY
from haulbook.operators.hierarchy import product_groups
from haulbook.operators.joins import join_lookup
from haulbook.operators.pivot import delivery_items
from haulbook.operators.summaries import count_rows
from haulbook.sources.workspace import materialize

# Sentinel for a null ship-point type in the origin mapping.
MISSING_TYPE = "NULL"


def known_carriers(master_codes: DataFrame) -> DataFrame:
    """Select the carrier codes from the master codes."""
    return master_codes.filter("code_set = 'CARRIER'").selectExpr(
        "code AS carrier_code"
    )


def site_master(master_codes: DataFrame) -> DataFrame:
    """Select the ship points from the master codes, with their type and origin kind."""
    sites = master_codes.filter("code_set = 'SHIP_POINT'")
    return sites.selectExpr("code AS ship_point", "master_type", "origin_kind")


def channel_codes(master_codes: DataFrame) -> DataFrame:
    """Select the legacy channel codes and their descriptions from the master codes."""
    return master_codes.filter("code_set = 'CHANNEL'").selectExpr(
        "code AS channel_code", "channel_desc"
    )


@dataclass(frozen=True)
class Lookups:
    """Lookup tables used to enrich delivery items."""

    product_groups: DataFrame
    carriers: DataFrame
    ship_points: DataFrame
    programs: DataFrame
    countries: DataFrame
    origins: DataFrame

    @classmethod
    def from_tables(
        cls, tables: Mapping[str, DataFrame], config: ReportConfig = DEFAULT_CONFIG
    ) -> Lookups:
        """Build the lookups from the input tables, keyed by table name."""
        hierarchy_tables = (
            tables[name] for name in ("group_members", "group_scopes", "group_defs")
        )
        return cls(
            product_groups=product_groups(*hierarchy_tables, config),
            carriers=known_carriers(tables["master_codes"]),
            ship_points=site_master(tables["master_codes"]),
            programs=tables["product_programs"],
            countries=tables["country_forecast"],
            origins=tables["origin_forecast"],
        )

    def resolved(self) -> Lookups:
        """Return a copy with the same rows and the hierarchy materialized, so repeated reads skip its joins."""
        return replace(
            self, product_groups=materialize(self.product_groups, "hierarchy")
        )

    def fixed_for_totals(self) -> Lookups:
        """Return a copy with the hierarchy pre-aggregated and materialized, for jobs that sum items repeatedly."""
        return replace(
            self,
            product_groups=materialize(
                _count_group_assignments(self.product_groups), "hierarchy"
            ),
        )


def _count_group_assignments(groups: DataFrame) -> DataFrame:
    """Aggregate to one row per product and group, with the row count in ``copies``."""
    return (
        groups
        if "copies" in groups.columns
        else count_rows(groups, ["product_id", "product_group"], "copies")
    )


def attach_product_group(
    items: DataFrame, groups: DataFrame, charges: DataFrame | None = None
) -> DataFrame:
    """Add ``product_group``, which is null for unclassified products.

    The hierarchy grows with the catalog and freight is skewed toward a few products, so hot keys are salted
    above the broadcast limit. If the items' ``charges`` are provided, hot keys are detected by scanning one
    column of that table instead of computing the items twice.
    """
    return join_lookup(
        items, groups, ["product_id"], key_source=charges, row_key=LINE_KEY
    )


def attach_weighted_product_group(
    items: DataFrame,
    groups: DataFrame,
    key_source: DataFrame | None = None,
    row_key: Sequence[str] = LINE_KEY,
) -> DataFrame:
    """Add ``product_group`` like ``attach_product_group``, for items that will only be summed.

    Duplicate memberships scale the item's measures instead of duplicating its rows. The totals are the same,
    but the join avoids fanning out a hot product's items across its duplicate memberships.
    """
    weighted_measures = {
        name: F.expr(f"IF(copies > 1, copies * {name}, {name})")
        for name in ITEM_MEASURES
    }
    joined = join_lookup(
        items,
        _count_group_assignments(groups),
        ["product_id"],
        key_source=key_source,
        row_key=row_key,
    )
    return joined.withColumns(weighted_measures).drop("copies")


def flag_known_carrier(items: DataFrame, carriers: DataFrame) -> DataFrame:
    """Add ``known_carrier_flag``: 1 if the first segment's carrier is on the carrier list, else 0."""
    carrier_lookup = carriers.selectExpr(
        "carrier_code AS carrier_sg", "1 AS known_carrier_flag"
    )
    flagged = join_lookup(items, carrier_lookup, ["carrier_sg"])
    return flagged.withColumn(
        "known_carrier_flag", F.coalesce("known_carrier_flag", F.lit(0))
    )


def attach_program(items: DataFrame, programs: DataFrame) -> DataFrame:
    """Add the ``program_code`` of the item's product group."""
    return join_lookup(items, programs, ["product_group"])


def attach_country_forecast(items: DataFrame, countries: DataFrame) -> DataFrame:
    """Add the destination's forecast region, ``country_fcst``, and distribution centre, ``dc_fcst``."""
    return join_lookup(
        items, countries.withColumnRenamed("country", "dest_country"), ["dest_country"]
    )


def origin_type_key() -> Column:
    """Return the ship-point type join key for the origin mapping, which has dedicated rows for null types."""
    return F.coalesce("ship_point_type", F.lit(MISSING_TYPE))


def attach_origin_forecast(items: DataFrame, origins: DataFrame) -> DataFrame:
    """Add ``origin_fcst`` by joining on source city and ship-point type."""
    origin_lookup = origins.select(
        "source_city", origin_type_key().alias("type_key"), "origin_fcst"
    )
    joined = join_lookup(
        items.withColumn("type_key", origin_type_key()),
        origin_lookup,
        ["source_city", "type_key"],
    )
    return joined.drop("type_key")


def ship_point_class_with_master(
    raw_type: Column, config: ReportConfig
) -> tuple[Column, Column]:
    """Return the ship-point type and deployment expressions for rows already joined to the site master."""
    code = F.col("ship_point")
    is_store = F.col("origin_kind").isin(*config.store_origins)
    return routing.classify_ship_point_with_master(
        raw_type, code, is_store
    ), routing.classify_deployment(raw_type, code)


def backfill_ship_point_type(
    items: DataFrame, ship_points: DataFrame, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Add ``filled_type_raw``, ``new_ship_point_type`` and ``new_deployment`` using the site master.

    The master fills null types without overwriting existing ones, and identifies which direct sites are stores.
    """
    filled_type = F.coalesce("ship_point_type_raw", "master_type")
    new_type, new_deployment = ship_point_class_with_master(filled_type, config)
    return (
        join_lookup(items, ship_points, ["ship_point"])
        .withColumns(
            {
                "filled_type_raw": filled_type,
                "new_ship_point_type": new_type,
                "new_deployment": new_deployment,
            }
        )
        .drop("master_type", "origin_kind")
    )


def is_in_group(group_name: str, ignore_case: bool = False) -> Column:
    """Return whether an item belongs to the given product group; false for unclassified items."""
    group = F.col("product_group")
    target = F.lit(group_name)
    return (
        F.upper(group).eqNullSafe(F.upper(target))
        if ignore_case
        else group.eqNullSafe(target)
    )


def exclude_product_group(
    items: DataFrame, group_name: str, ignore_case: bool = False
) -> DataFrame:
    """Filter out items in the given product group, keeping unclassified items."""
    return items.filter(~is_in_group(group_name, ignore_case))


def origin() -> dict[str, Column]:
    """Return the ``origin`` expression for items already joined to the origin mapping."""
    return {
        "origin": routing.resolve_origin(F.col("origin_fcst"), F.col("ship_point_type"))
    }


def enrich_items(
    items: DataFrame,
    lookups: Lookups,
    config: ReportConfig = DEFAULT_CONFIG,
    charges: DataFrame | None = None,
    for_totals: bool = False,
) -> DataFrame:
    """Add product group, carrier flag, program, forecast labels and origin, and drop the excluded group.

    Args:
        charges: The source charges of these items, which are cheaper to scan for hot product keys.
        for_totals: Whether the rows will only be summed, so duplicates of an item can become one weighted row.
    """
    attach_group = attach_weighted_product_group if for_totals else attach_product_group
    items = attach_group(items, lookups.product_groups, charges)
    items = exclude_product_group(
        items, config.excluded_group, config.exclude_ignore_case
    )
    if config.backfill_ship_points:
        items = (
            backfill_ship_point_type(items, lookups.ship_points, config)
            .drop("filled_type_raw", "ship_point_type", "deployment")
            .withColumnsRenamed(
                {
                    "new_ship_point_type": "ship_point_type",
                    "new_deployment": "deployment",
                }
            )
        )
    items = flag_known_carrier(items, lookups.carriers)
    items = attach_program(items, lookups.programs)
    items = attach_country_forecast(items, lookups.countries)
    items = attach_origin_forecast(items, lookups.origins)
    return items.withColumns(origin())


def mode_and_channel() -> dict[str, Column]:
    """Return the ``shipment_mode`` and ``channel`` expressions, which are shared with the legacy report."""
    route_cols = map(
        F.col,
        ("dest_region", "deployment", "source_country", "dest_country", "source_city"),
    )
    return {
        "shipment_mode": routing.classify_shipment_mode(*route_cols),
        "channel": routing.map_channel(F.col("channel_desc")),
    }


def route_classes() -> dict[str, Column]:
    """Return the ``bulk_parcel`` and ``sto_type`` expressions for items that already have ``channel``."""
    return {
        "bulk_parcel": routing.classify_bulk_parcel(
            *map(F.col, ("dest_region", "carrier_type_fl", "channel"))
        ),
        "sto_type": routing.classify_stock_transfer(
            F.col("ship_point_type"), F.col("direction")
        ),
    }


def route_label() -> dict[str, Column]:
    """Return the ``deployment_mix`` expression for enriched and routed items."""
    class_cols = map(
        F.col,
        (
            "costed_flag",
            "origin",
            "shipment_mode",
            "deployment",
            "bulk_parcel",
            "channel",
        ),
    )
    mix = routing.deployment_mix(
        *class_cols, source=F.col("source_country"), dest=F.col("dest_country")
    )
    return {"deployment_mix": mix}


def with_mode_and_channel(items: DataFrame) -> DataFrame:
    """Add ``shipment_mode`` and ``channel``."""
    return items.withColumns(mode_and_channel())


def route_items(items: DataFrame) -> DataFrame:
    """Add ``shipment_mode``, ``channel``, ``bulk_parcel`` and ``sto_type``, none of which needs a lookup."""
    return with_mode_and_channel(items).withColumns(route_classes())


def classify_items(enriched_items: DataFrame) -> DataFrame:
    """Add the route classifications and ``deployment_mix`` to enriched items."""
    return route_items(enriched_items).withColumns(route_label())


def classify_charges(
    charges: DataFrame,
    lookups: Lookups,
    config: ReportConfig = DEFAULT_CONFIG,
    for_totals: bool = False,
) -> DataFrame:
    """Build classified items from the in-scope charges. These are the detail rows that the report aggregates."""
    return classify_items(
        enrich_items(
            delivery_items(charges, config), lookups, config, charges, for_totals
        )
    )
