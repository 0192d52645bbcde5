"""Builders for test rows and tables. All ids, codes and amounts are synthetic."""

from collections.abc import Iterable, Mapping
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from haulbook import FiscalQuarter
from haulbook.sources.schemas import ALL_TABLES, CHARGE_FEED, CHARGES

CURRENT_QUARTER = FiscalQuarter(2026, 2)
CURRENT_QUARTER_START = date(2026, 5, 3)


def fiscal_labels(offset: int) -> dict:
    quarter = CURRENT_QUARTER.shift(offset)
    return {
        "fiscal_year": f"{quarter.year} ",
        "fiscal_quarter": f" Q{quarter.number}",
        "fiscal_qtr_year": f"Q{quarter.number}-{quarter.year}",
    }


def quarter_start_date(offset: int) -> date:
    return CURRENT_QUARTER_START + timedelta(weeks=13 * offset)


def in_quarter(offset: int) -> dict:
    """Return the date and fiscal columns of a charge shipped ``offset`` quarters from the current quarter."""
    return {
        "ship_date": quarter_start_date(offset),
        "rolling_quarter": offset,
        **fiscal_labels(offset),
    }


def make_calendar() -> list[dict]:
    """Build calendar rows for each quarter's first day. PAC is one quarter ahead of the corporate calendar."""
    return [
        {
            "cal_date": quarter_start_date(offset),
            "calendar_region": region,
            **fiscal_labels(offset + region_offset),
        }
        for offset in range(-8, 3)
        for region, region_offset in (("AMR", 0), ("PAC", 1))
    ]


def make_charge(**changes) -> dict:
    """Build a final-leg charge in scope for the report: international bulk freight from a hub to a reseller."""
    return {
        "delivery_id": "D1",
        "item_nr": 10,
        "product_id": "P1",
        "direction": "OB",
        "costed_flag": "Y",
        "delivery_type": "STD",
        "dest_region": "AMR",
        "dest_country": "US",
        "source_country": "CN",
        "source_city": "Shenzhen",
        "ship_point": "H1",
        "ship_point_type_raw": "HUB",
        "channel_desc": "Rslr:Reseller",
        "pickup_category": "$NA",
        "leg_type": "FL",
        "charge_name": "BASE FREIGHT",
        "carrier_code": "C1",
        "carrier_type": "BULK",
        "qty": 5,
        "accrual_cost_usd": 10,
        "rated_cost_usd": 8,
        "rated_wt_kg": 2,
        "loaded_at": datetime(2026, 5, 4),
        **in_quarter(0),
        **changes,
    }


def make_change(change_id: int, **changes) -> dict:
    """Build a change feed row that updates the default charge."""
    defaults = {
        name: value
        for name, value in make_charge().items()
        if name in CHARGE_FEED.columns
    }
    return {
        **defaults,
        "change_id": change_id,
        "changed_at": datetime(2026, 7, 20),
        "delete_ind": "A",
        **changes,
    }


def hierarchy(*assignments: tuple[str | None, str]) -> dict[str, list[dict]]:
    """Build the three tables of the current hierarchy from ``(product, group name)`` pairs."""
    names = sorted({name for _, name in assignments})
    return {
        "group_members": [
            {
                "product_id": product,
                "model": "CURRENT",
                "group_code": name,
                "scope_id": 1,
            }
            for product, name in assignments
        ],
        "group_scopes": [
            {"group_code": name, "scope_id": 1, "scope_type": "PRD"} for name in names
        ],
        "group_defs": [
            {
                "group_code": name,
                "model": "CURRENT",
                "group_name": name,
                "group_owner": "finance",
            }
            for name in names
        ],
    }


def with_legacy_hierarchy(
    current: Mapping[str, list[dict]], *assignments: tuple[str | None, str]
) -> dict:
    """Return the current hierarchy tables plus legacy hierarchy rows built from ``(product, group name)`` pairs."""
    legacy_fields = {"model": "LEGACY", "hierarchy": "PRD"}
    members = [
        {"product_id": product, "group_code": name, **legacy_fields}
        for product, name in assignments
    ]
    names = sorted({name for _, name in assignments})
    defs = [
        {"group_code": name, "group_name": name, "category": "all", **legacy_fields}
        for name in names
    ]
    return {
        **current,
        "group_members": current["group_members"] + members,
        "group_defs": current["group_defs"] + defs,
    }


def make_arrow_table(schema: StructType, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table from row dicts. Omitted columns are null; decimals may be numbers or strings."""
    rows = list(rows)
    unknown_columns = {name for row in rows for name in row} - set(schema.names)
    assert not unknown_columns, f"no such columns: {unknown_columns}"
    decimals = {
        field.name for field in schema if field.dataType.typeName() == "decimal"
    }
    typed_rows = [
        {
            name: (
                Decimal(str(value)) if name in decimals and value is not None else value
            )
            for name, value in row.items()
        }
        for row in rows
    ]
    return pa.Table.from_pylist(typed_rows, to_arrow_schema(schema))


def write_file(path: Path, schema: StructType, rows: Iterable[Mapping]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(schema, rows), path)
    return str(path)


def write_tables(folder: Path, **rows: Iterable[Mapping]) -> str:
    assert set(rows) <= {table.name for table in ALL_TABLES}
    for table in ALL_TABLES:
        write_file(
            folder / f"{table.name}.parquet", table.schema, rows.get(table.name, ())
        )
    return str(folder)


def make_df(spark: SparkSession, schema_ddl: str, rows: Iterable[tuple]) -> DataFrame:
    """A small DataFrame from tuples and a column list such as ``key string, value int``."""
    schema = StructType.fromDDL(schema_ddl)
    return spark.createDataFrame(
        make_arrow_table(
            schema, (dict(zip(schema.names, row, strict=True)) for row in rows)
        )
    )


def make_charges_df(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(CHARGES.schema, rows), CHARGES.schema)
