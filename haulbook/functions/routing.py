"""Classification rules for a shipment's origin site type and routing.

Codes are matched exactly, and a comparison with null is never true.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

RETAIL_STORE = "RETAIL STORE"
DC_OUTBOUND = "DC_OUTBOUND"

# Store codes are an uppercase R followed by one to four digits.
STORE_CODE_PATTERN = r"\AR[0-9]{1,4}\z"
# Site types that ship from stock, so their freight counts as outbound from a distribution centre.
STOCKED_SITE_TYPES = (RETAIL_STORE, "HUB", "HUB-RETURN")
# Destination regions for which a shipment mode is planned.
PLANNED_REGIONS = ("AMR", "EURO", "PAC")
# Final-leg carrier types that deliver individual parcels.
PARCEL_CARRIER_TYPES = ("PARCEL", "POSTAL")
# Maps uppercase channel descriptions to sales channels.
CHANNELS = {
    "ONLINE:ONLINE": "ONLINE",
    "RETAIL:RETAIL": "RETAIL",
    "RETAIL RPLN:RETAIL REPLENISH": "RETAIL",
    "INTRCO:INTERCOMPANY": "RESELLER",
    "RSLR:RESELLER": "RESELLER",
    "EDU:EDUCATION": "EDUCATION",
}


def _is_direct(raw_type: Column) -> Column:
    return F.upper(raw_type) == "DIRECT"


def classify_ship_point(raw_type: Column, code: Column) -> Column:
    """Return the uppercase site type, mapping direct sites to ``OEM``. If null, infer stores from the code."""
    declared_type = F.when(_is_direct(raw_type), "OEM").otherwise(F.upper(raw_type))
    return F.coalesce(
        declared_type, F.when(code.rlike(STORE_CODE_PATTERN), RETAIL_STORE)
    )


def classify_ship_point_with_master(
    raw_type: Column, code: Column, is_store: Column
) -> Column:
    """Like ``classify_ship_point``, but direct sites listed as stores in the site master become retail stores."""
    return F.when(_is_direct(raw_type) & is_store, RETAIL_STORE).otherwise(
        classify_ship_point(raw_type, code)
    )


def classify_deployment(raw_type: Column, code: Column) -> Column:
    """Return ``DS`` for direct shipments from a manufacturer or vendor, otherwise ``FD``. Hubs are always ``FD``.

    Prefix matching on the raw type is case-sensitive, so a lowercase ``oem`` stays ``FD``.
    """
    is_direct_ship = (
        raw_type.startswith("OEM") | code.startswith("V") | _is_direct(raw_type)
    )
    return (
        F.when(raw_type.startswith("HUB"), "FD")
        .when(is_direct_ship, "DS")
        .otherwise("FD")
    )


def classify_shipment_mode(
    region: Column, deployment: Column, source: Column, dest: Column, city: Column
) -> Column:
    """Return ``DC_Outbound``, ``LOCAL`` or ``AIR``, or null outside ``PLANNED_REGIONS``.

    European freight from Ireland is local regardless of deployment. Two other cross-border lanes are
    local for direct shipments only.
    """
    always_local = (region == "EURO") & (source == "IE")
    local_when_direct = (
        (source == dest)
        | ((region == "PAC") & (city == "SHENZHEN") & (dest == "HK"))
        | ((region == "AMR") & (source == "BR") & (dest == "US"))
    )
    mode = (
        F.when(always_local, "LOCAL")
        .when(deployment == "FD", "DC_Outbound")
        .when(local_when_direct, "LOCAL")
        .otherwise("AIR")
    )
    return F.when(region.isin(*PLANNED_REGIONS), mode)


def map_channel(description: Column) -> Column:
    """Map an uppercase channel description to its sales channel, or null if unmapped."""
    channel_map = F.create_map(
        *(F.lit(text) for entry in CHANNELS.items() for text in entry)
    )
    return F.try_element_at(channel_map, description)


def classify_stock_transfer(ship_point_type: Column, direction: Column) -> Column:
    """Return ``STO`` (stock transfer order) for inbound freight from a hub, otherwise ``NON-STO``."""
    return F.when((direction == "IB") & (ship_point_type == "HUB"), "STO").otherwise(
        "NON-STO"
    )


def resolve_origin(origin_fcst: Column, ship_point_type: Column) -> Column:
    """Return the mapped forecast origin, falling back to ``DC_OUTBOUND`` for sites that ship from stock."""
    return F.coalesce(
        origin_fcst, F.when(ship_point_type.isin(*STOCKED_SITE_TYPES), DC_OUTBOUND)
    )


def classify_bulk_parcel(
    region: Column, final_carrier_type: Column, channel: Column
) -> Column:
    """Classify as ``PARCEL`` or ``BULK`` by final carrier type in the Americas and by sales channel elsewhere."""
    is_parcel_carrier = final_carrier_type.isin(*PARCEL_CARRIER_TYPES)
    is_parcel = F.when(region == "AMR", is_parcel_carrier).otherwise(
        channel == "ONLINE"
    )
    return F.when(is_parcel, "PARCEL").otherwise("BULK")


def deployment_mix(
    costed_flag: Column,
    origin: Column,
    shipment_mode: Column,
    deployment: Column,
    bulk_parcel: Column,
    channel: Column,
    source: Column,
    dest: Column,
) -> Column:
    """Build the route label used for planning, such as ``INTERNATIONAL_FD_BULK_RESELLER``.

    The label is null for uncosted freight, or when the route type or channel is unknown.
    """
    route_type = (
        F.when(origin == DC_OUTBOUND, "OUTBOUND")
        .when(
            (shipment_mode == "LOCAL") | (source == dest),
            F.concat(F.lit("LOCAL_"), deployment),
        )
        .when(source != dest, F.concat(F.lit("INTERNATIONAL_"), deployment))
    )
    separator = F.lit("_")
    return F.when(
        costed_flag == "Y",
        F.concat(route_type, separator, bulk_parcel, separator, channel),
    )
