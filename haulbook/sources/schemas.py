"""Input table schemas. Tables may contain duplicate rows, and most columns other than the line key are nullable."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from haulbook.layout import AMOUNTS, CARRIER_TYPES, CARRIERS, ITEM_ATTRIBUTES, ITEM_KEY


@dataclass(frozen=True)
class Table:
    """An input table's name and required columns."""

    name: str
    fields: tuple[StructField, ...]

    @property
    def schema(self) -> StructType:
        return StructType(list(self.fields))

    @property
    def columns(self) -> tuple[str, ...]:
        return tuple(field.name for field in self.fields)

    def only(self, *columns: str) -> Table:
        """Return a copy that requires only these columns, so a job still runs if others are dropped upstream."""
        schema = self.schema
        return Table(
            self.name, tuple(schema[column] for column in dict.fromkeys(columns))
        )


def _fields(data_type: DataType, *names: str) -> tuple[StructField, ...]:
    return tuple(StructField(name, data_type) for name in names)


def _string_fields(*names: str) -> tuple[StructField, ...]:
    return _fields(StringType(), *names)


def _decimal_fields(*names: str) -> tuple[StructField, ...]:
    return _fields(DecimalType(18, 6), *names)


_DELIVERY_LINE_FIELDS = _string_fields("delivery_id") + _fields(LongType(), "item_nr")
_ROUTE_FIELDS = _string_fields(
    "dest_region", "dest_country", "source_country", "source_city", "ship_point"
)
_FISCAL_LABEL_FIELDS = _string_fields(
    "fiscal_year", "fiscal_quarter", "fiscal_qtr_year"
)
_CHARGE_FIELDS = (
    _DELIVERY_LINE_FIELDS
    + _string_fields("product_id", "direction", "costed_flag")
    + _fields(DateType(), "ship_date")
    + _string_fields("po_type", "delivery_type")
    + _ROUTE_FIELDS
    + _string_fields(
        "ship_point_type_raw",
        "channel_desc",
        "pickup_category",
        "charter_deal_type",
        "charter_flag",
    )
    + _string_fields(
        "rate_type",
        "leg_type",
        "charge_name",
        "charge_category",
        "carrier_code",
        "carrier_type",
    )
    + _fields(IntegerType(), "leg_count")
    + _fields(LongType(), "qty")
    + _decimal_fields(
        "accrual_wt_kg", "billed_wt_kg", "billed_final_wt_kg", "rated_wt_kg"
    )
    + _decimal_fields("accrual_cost_usd", "rated_cost_usd", "fuel_rate")
    + _string_fields("fuel_charge_type", "reporting_flag", "remark")
    + _fields(TimestampNTZType(), "loaded_at")
)

CHARGES = Table(
    "charges",
    _CHARGE_FIELDS + _FISCAL_LABEL_FIELDS + _fields(IntegerType(), "rolling_quarter"),
)
REPORT_CHARGES = CHARGES.only(
    *ITEM_KEY,
    *ITEM_ATTRIBUTES,
    "fiscal_year",
    "leg_type",
    "carrier_code",
    "carrier_type",
    "qty",
    "accrual_wt_kg",
    "billed_wt_kg",
    "billed_final_wt_kg",
    "rated_wt_kg",
    "accrual_cost_usd",
    "rated_cost_usd",
)
NAMED_CHARGES = CHARGES.only(*REPORT_CHARGES.columns, "charge_name")
CHARGE_FEED = Table(
    "charge_feed",
    _fields(LongType(), "change_id")
    + _fields(TimestampNTZType(), "changed_at")
    + _string_fields("delete_ind")
    + _CHARGE_FIELDS,
)
NAMED_FEED = CHARGE_FEED.only(
    "change_id",
    "delete_ind",
    "ship_date",
    *(name for name in NAMED_CHARGES.columns if name in CHARGE_FEED.columns),
)
LEGACY_RECORDS = Table(
    "legacy_records",
    _DELIVERY_LINE_FIELDS
    + _string_fields("record_type", "product_id", "costed_flag")
    + _fields(DateType(), "ship_date")
    + _string_fields("delivery_type")
    + _ROUTE_FIELDS
    + _string_fields(
        "channel_code",
        "pickup_category",
        "charter_deal_type",
        "charter_flag",
        *CARRIERS,
        *CARRIER_TYPES,
    )
    + _fields(LongType(), "qty")
    + _decimal_fields(*AMOUNTS),
)

GROUP_MEMBERS = Table(
    "group_members",
    _string_fields("product_id", "model", "group_code")
    + _fields(LongType(), "scope_id")
    + _string_fields("hierarchy"),
)
GROUP_SCOPES = Table(
    "group_scopes",
    _string_fields("group_code")
    + _fields(LongType(), "scope_id")
    + _string_fields("scope_type"),
)
GROUP_DEFS = Table(
    "group_defs",
    _string_fields(
        "group_code", "model", "group_name", "group_owner", "hierarchy", "category"
    ),
)
MASTER_CODES = Table(
    "master_codes",
    _string_fields("code", "code_set", "master_type", "origin_kind", "channel_desc"),
)
PRODUCT_PROGRAMS = Table(
    "product_programs", _string_fields("product_group", "program_code")
)
COUNTRY_FORECAST = Table(
    "country_forecast", _string_fields("country", "country_fcst", "dc_fcst")
)
ORIGIN_FORECAST = Table(
    "origin_forecast", _string_fields("source_city", "ship_point_type", "origin_fcst")
)
PROXY_COUNTRIES = Table(
    "proxy_countries", _string_fields("from_country", "to_country", "to_region")
)
FISCAL_CALENDAR = Table(
    "fiscal_calendar",
    _fields(DateType(), "cal_date")
    + _string_fields("calendar_region")
    + _FISCAL_LABEL_FIELDS,
)

HIERARCHY_TABLES = (GROUP_MEMBERS, GROUP_SCOPES, GROUP_DEFS)
ENRICHMENT_TABLES = (
    *HIERARCHY_TABLES,
    MASTER_CODES,
    PRODUCT_PROGRAMS,
    COUNTRY_FORECAST,
    ORIGIN_FORECAST,
)
LOOKUP_TABLES = (*ENRICHMENT_TABLES, PROXY_COUNTRIES, FISCAL_CALENDAR)
ALL_TABLES = (CHARGES, CHARGE_FEED, LEGACY_RECORDS, *LOOKUP_TABLES)
