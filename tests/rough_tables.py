"""Small, dirty input tables covering every data quality issue the sources allow.

All data is synthetic, including the deliberately malformed codes and names. Values are drawn from short
lists so that keys collide, sums tie and each rule is tested against nulls, blanks, padding and mixed case.
"""

import random
from datetime import date, datetime, timedelta

from haulbook.layout import AMOUNTS, CARRIER_TYPES, CARRIERS
from haulbook.sources.schemas import CHARGE_FEED, LEGACY_RECORDS
from tests.builders import make_calendar, quarter_start_date, in_quarter

NBSP = "\N{NO-BREAK SPACE}"
PRODUCTS = [*(f"P{number}" for number in range(24)), "p1", "", None]
COUNTRIES = ["US", "US", "BR", "CN", "HK", "DE", "IE", "us", "", None]
CITIES = [
    "Shenzhen",
    f"{NBSP} shenzhen {NBSP}",
    f" {NBSP}Shenzhen",
    "Émbara",
    "Oslo\n",
    "東京",
    "\U0001f69a",
    "",
    None,
]
SHIP_POINTS = [
    "H1",
    "V2",
    "M3",
    "R12",
    "R12\n",
    "R12345",
    "R",
    "r1",
    "1001",
    "FAC1",
    "",
    None,
]
SITE_TYPES = [
    "HUB",
    "HUB",
    "hub",
    "HUB-RETURN",
    "OEM",
    "oem",
    "Direct",
    "Retail Store",
    "NULL",
    "",
    None,
    None,
    None,
]
CHANNELS = [
    "Online:Online",
    "RETAIL:RETAIL",
    "Rslr:Reseller",
    "Rslr:Reseller",
    "Rslr:Reseller ",
    "edu:education",
    None,
]
CARRIER_CODES = ["C1", "C1", "C2", "C3", "c1", "", None]
CARRIER_TYPE_NAMES = ["BULK", "Parcel", "POSTAL", "air", " ", "", None]
AMOUNT_VALUES = [0, 1, 1, 2, 3, "0.01", "0.0101", "2.5", -4, "1234.567891", None]
GROUP_CODES = [*(f"G{number}" for number in range(10)), None]
GROUP_NAMES = [
    *(f"PRD_Line_{number}" for number in range(6)),
    "PRD_Software_Other",
    "PRD_É:x ",
    "prd_misc",
    None,
]

ITEM_VALUES = {
    "product_id": ["P0"] * 12 + PRODUCTS,
    "direction": ["OB"] * 12 + ["IB", "IB", "ob", None],
    "costed_flag": ["Y"] * 16 + ["N", "y", None],
    "delivery_type": ["STD"] * 12 + ["PALLET", "nl", "NL", "LR", None],
    "po_type": ["STD", "RUSH", None],
    "dest_region": ["AMR", "AMR ", "PAC", " PAC", "EURO", "MEA", "amr", "", None],
    "dest_country": COUNTRIES,
    "source_country": COUNTRIES,
    "source_city": CITIES,
    "ship_point": SHIP_POINTS,
    "ship_point_type_raw": SITE_TYPES,
    "channel_desc": CHANNELS,
    "pickup_category": ["$NA", "PICKUP", "", None],
    "charter_deal_type": ["spot", "Block", "BLOCK", None],
    "charter_flag": ["Y", "y", "N", None],
    "rate_type": ["CONTRACT", "SPOT", None],
    "leg_count": [1, 2, 3, None],
    "qty": [0, 1, 5, 40, -1, None],
    "accrual_wt_kg": AMOUNT_VALUES,
}
CHARGE_VALUES = {
    "leg_type": [
        "SEG1",
        "SEG1",
        "LH1",
        "LH1",
        "LH2",
        "LH3",
        "FL",
        "FL",
        "FL",
        "fl",
        "XX",
        "",
        None,
    ],
    "charge_name": ["BASE FREIGHT"] * 5 + ["HANDLING", "base freight", None],
    "charge_category": ["BASE FREIGHT", "OTHER", None],
    "carrier_code": CARRIER_CODES,
    "carrier_type": CARRIER_TYPE_NAMES,
    "fuel_charge_type": ["PCT", "", None],
    "reporting_flag": ["Y", "N", "y", None],
    "remark": [None, None, " padded", f"padded{NBSP}", "$NA", "   ", "long " * 500],
    "loaded_at": [
        datetime(2025, 12, 31, 23, 59, 59),
        datetime(2026, 1, 1),
        datetime(2026, 3, 8, 2, 30),
    ],
    **dict.fromkeys(
        (
            "billed_wt_kg",
            "billed_final_wt_kg",
            "rated_wt_kg",
            "accrual_cost_usd",
            "rated_cost_usd",
            "fuel_rate",
        ),
        AMOUNT_VALUES,
    ),
}
EDGE_CASE_PERIODS = {
    "ship_date": [
        date(2099, 12, 31),
        date(2026, 6, 19),
        date(2026, 7, 19),
        date(2027, 1, 1),
        None,
    ],
    "fiscal_year": ["26", "FY26", "2026\n", "", None],
    "fiscal_quarter": ["Q5", "q1", "", None],
    "fiscal_qtr_year": [
        "",
        "$NA",
        "NULL",
        "a/b=c",
        "__HIVE_DEFAULT_PARTITION__",
        "2026",
        "Ü",
        None,
    ],
    "rolling_quarter": [-6, 0, None],
}


def generate_dirty_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    lines = [
        {"delivery_id": f"D{number // 3}", "item_nr": 10 * (number % 3)}
        for number in range(600)
    ]
    charges = [
        row
        for line in lines
        for row in _generate_item_charges(rng, line, rng.randint(1, 5))
    ]
    charges += (
        _generate_item_charges(rng, lines[4], 500)
        + rng.sample(charges, 100)
        + [charges[0]] * 300
    )
    rng.shuffle(charges)
    invalid_labels = {
        "fiscal_year": "FY",
        "fiscal_quarter": "Q9",
        "fiscal_qtr_year": "",
    }
    return {
        "charges": charges,
        "charge_feed": _generate_feed(rng, charges, lines),
        "legacy_records": _generate_legacy_records(rng, charges),
        "fiscal_calendar": [
            *make_calendar(),
            {"cal_date": date(2027, 1, 1), "calendar_region": "AMR", **invalid_labels},
        ],
        **_lookups(rng),
    }


def _sample_values(rng: random.Random, values: dict[str, list]) -> dict:
    return {name: rng.choice(choices) for name, choices in values.items()}


def _rows(rng: random.Random, count: int, **values: list) -> list[dict]:
    return [_sample_values(rng, values) for _ in range(count)]


def _generate_item_charges(rng: random.Random, line: dict, count: int) -> list[dict]:
    """Generate charges for one item, with occasional conflicts in its attributes and quarter."""
    item = {
        **line,
        **_sample_values(rng, ITEM_VALUES),
        **in_quarter(rng.randint(-6, 1)),
    }
    rows = []
    for _ in range(count):
        overrides = {
            name: value
            for name, value in _sample_values(
                rng, ITEM_VALUES | EDGE_CASE_PERIODS
            ).items()
            if rng.random() < 0.04
        }
        quarter_override = in_quarter(rng.randint(-6, 1)) if rng.random() < 0.05 else {}
        rows.append(
            {
                **item,
                **_sample_values(rng, CHARGE_VALUES),
                **quarter_override,
                **overrides,
            }
        )
    return rows


def _generate_feed(
    rng: random.Random, charges: list[dict], lines: list[dict]
) -> list[dict]:
    changed_charges = rng.sample(charges, 150) + [
        row for line in lines[:40] for row in _generate_item_charges(rng, line, 1)
    ]
    change_ids = [*rng.sample(range(-200, 600), 400), 2**63 - 1, -(2**63)]
    feed = []
    for change_id in change_ids:
        charge = {
            **rng.choice(changed_charges),
            "accrual_cost_usd": rng.choice([None, 3, "7.25"]),
        }
        if rng.random() < 0.2:
            charge["ship_date"] = quarter_start_date(rng.randint(-6, 1))
        changed_at = datetime(2026, 3, 7) + timedelta(
            microseconds=rng.randrange(3 * 86_400_000_000)
        )
        delay = rng.choice(
            [
                timedelta(0),
                timedelta(hours=24),
                timedelta(hours=24, microseconds=1),
                timedelta(days=9),
            ]
        )
        row = {
            **charge,
            "change_id": change_id,
            "changed_at": changed_at,
            "loaded_at": changed_at + delay,
            "delete_ind": rng.choice(["A"] * 6 + ["D", "d", "", None]),
        }
        feed.append({name: row[name] for name in CHARGE_FEED.columns})
    feed += rng.sample(feed, 60) + [feed[0]] * 200
    rng.shuffle(feed)
    return feed


def _generate_legacy_records(rng: random.Random, charges: list[dict]) -> list[dict]:
    """Generate legacy records with gaps and duplicates. Each also populates the columns of other record types."""
    values = {
        "channel_code": ["K1", "K2", "K9", None],
        **dict.fromkeys(CARRIERS, CARRIER_CODES + [None] * 9),
        **dict.fromkeys(CARRIER_TYPES, CARRIER_TYPE_NAMES + [None] * 9),
        **dict.fromkeys(AMOUNTS, AMOUNT_VALUES + [None] * 9),
    }
    deduplicated = list(
        {(row["delivery_id"], row["item_nr"]): row for row in charges}.values()
    )
    source_rows = [
        *deduplicated[:400],
        *({**row, "delivery_id": f"OLD{n}"} for n, row in enumerate(deduplicated[:30])),
    ]
    return [
        {
            **{name: row.get(name) for name in LEGACY_RECORDS.columns},
            **_sample_values(rng, values),
            "record_type": record_type,
        }
        for row in source_rows
        for record_type in ("ATTR", "COST", "ACCRUAL", "WEIGHT", "attr")
        for _ in range(rng.choice([0, 1, 1, 1, 1, 2, 3]))
    ]


def _lookups(rng: random.Random) -> dict[str, list[dict]]:
    models = ["CURRENT", "LEGACY"]
    hierarchies = ["PRD"] * 8 + ["GEO", None]
    site_values = {
        "master_type": ["DIRECT", *SITE_TYPES],
        "origin_kind": ["STORE", "DC", None],
        "channel_desc": CHANNELS,
    }
    owners = ["finance"] * 8 + ["sales"]
    categories = ["all"] * 8 + [None]
    group_def_values = {
        "group_owner": owners,
        "hierarchy": hierarchies,
        "category": categories,
    }
    code_name_pairs = [
        *zip(GROUP_CODES, GROUP_NAMES),
        ("G0", "PRD_Second_Name"),
        (None, "PRD_Lost"),
    ]
    return {
        "group_members": _rows(
            rng,
            60,
            product_id=PRODUCTS,
            model=models,
            group_code=GROUP_CODES,
            scope_id=[1] * 8 + [2, None],
            hierarchy=hierarchies,
        ),
        "group_scopes": [
            *(
                {"group_code": code, "scope_id": 1, "scope_type": "PRD"}
                for code in GROUP_CODES
            ),
            *_rows(
                rng,
                8,
                group_code=GROUP_CODES,
                scope_id=[1, 2, None],
                scope_type=["PRD", "prd", None],
            ),
        ],
        "group_defs": [
            {
                "group_code": code,
                "group_name": name,
                "model": model,
                **_sample_values(rng, group_def_values),
            }
            for code, name in code_name_pairs
            for model in models
        ],
        "master_codes": [
            *_rows(rng, 4, code=CARRIER_CODES, code_set=["CARRIER"], **site_values),
            *_rows(
                rng,
                4,
                code=["K1", "K2", "H1", None],
                code_set=["CHANNEL"],
                **site_values,
            ),
            *_rows(rng, 14, code=SHIP_POINTS, code_set=["SHIP_POINT"], **site_values),
        ],
        "product_programs": _rows(
            rng,
            6,
            product_group=["PRD_LINE_0", "PRD_LINE_1", "PRD_Line_2", None],
            program_code=["A", "B", None],
        ),
        "country_forecast": _rows(
            rng,
            7,
            country=COUNTRIES,
            country_fcst=["F1", "F2", None],
            dc_fcst=["DC", None],
        ),
        "origin_forecast": _rows(
            rng,
            14,
            source_city=["SHENZHEN", "ÉMBARA", "Shenzhen", "", None],
            ship_point_type=["HUB", "HUB", "OEM", "NULL", None],
            origin_fcst=["O1", "O2", "DC_OUTBOUND", None],
        ),
        "proxy_countries": _rows(
            rng,
            12,
            from_country=COUNTRIES,
            to_country=COUNTRIES,
            to_region=["R1", "R2", None],
        ),
    }
