"""Hand-computed test cases for the cleaning and routing rules."""

import pytest
from pyspark.sql import functions as F

from haulbook import FiscalQuarter, Scope
from haulbook.functions import routing
from haulbook.functions.fiscal import fiscal_quarter_label, rolling_quarter_offset
from haulbook.functions.text import NO_BREAK_SPACE, normalize_city, to_sql_list
from tests.builders import make_df


def check_rule(spark, rule, cases):
    """Assert the rule's output for each case, a tuple of string arguments followed by the expected result."""
    columns = [f"argument_{index}" for index in range(len(cases[0]) - 1)]
    input_df = make_df(
        spark,
        ", ".join(f"{name} string" for name in columns),
        [case[:-1] for case in cases],
    )
    assert [
        tuple(row) for row in input_df.select("*", rule(*map(F.col, columns))).collect()
    ] == cases


def test_ship_point_type(spark):
    cases = [
        (None, "R12", "RETAIL STORE"),
        (None, "R1234", "RETAIL STORE"),
        (None, "R12345", None),
        (None, "r12", None),
        (None, "R", None),
        (None, "R12\n", None),
        (None, "R\N{ARABIC-INDIC DIGIT ONE}", None),
        (None, None, None),
        ("", "R12", ""),
        ("hub", "V01", "HUB"),
        ("HUB-RETURN", "H02", "HUB-RETURN"),
        ("Direct", "M03", "OEM"),
        (" DIRECT", "M03", " DIRECT"),
    ]
    check_rule(spark, routing.classify_ship_point, cases)


def test_deployment_matches_prefixes_on_raw_type(spark):
    cases = [
        ("HUB", "V01", "FD"),
        ("HUB-RETURN", "V01", "FD"),
        ("hub", "V01", "DS"),
        ("OEM-PARTNER", "M01", "DS"),
        ("oem", "M02", "FD"),
        ("Direct", "M03", "DS"),
        (None, "V02", "DS"),
        (None, "v02", "FD"),
        (None, None, "FD"),
    ]
    check_rule(spark, routing.classify_deployment, cases)


def test_shipment_mode(spark):
    cases = [
        ("PAC", "DS", "CN", "HK", "SHENZHEN", "LOCAL"),
        ("PAC", "FD", "CN", "HK", "SHENZHEN", "DC_Outbound"),
        ("AMR", "DS", "CN", "HK", "SHENZHEN", "AIR"),
        ("AMR", "DS", "BR", "US", None, "LOCAL"),
        ("AMR", "DS", "US", "BR", None, "AIR"),
        ("PAC", "DS", "BR", "US", None, "AIR"),
        ("EURO", "FD", "IE", "DE", None, "LOCAL"),
        ("AMR", "FD", "IE", "US", None, "DC_Outbound"),
        ("EURO", "FD", "DE", "DE", None, "DC_Outbound"),
        ("EURO", "DS", "DE", "DE", None, "LOCAL"),
        ("EURO", "DS", None, None, None, "AIR"),
        ("MEA", "FD", "AE", "AE", None, None),
        (None, "FD", "US", "US", None, None),
    ]
    check_rule(spark, routing.classify_shipment_mode, cases)


def test_channel(spark):
    cases = [
        ("ONLINE:ONLINE", "ONLINE"),
        ("RETAIL:RETAIL", "RETAIL"),
        ("RETAIL RPLN:RETAIL REPLENISH", "RETAIL"),
        ("INTRCO:INTERCOMPANY", "RESELLER"),
        ("RSLR:RESELLER", "RESELLER"),
        ("EDU:EDUCATION", "EDUCATION"),
        ("RSLR:RESELLER ", None),
        (None, None),
    ]
    check_rule(spark, routing.map_channel, cases)


def test_only_inbound_hub_freight_is_a_stock_transfer(spark):
    cases = [
        ("HUB", "IB", "STO"),
        ("HUB", "OB", "NON-STO"),
        ("HUB-RETURN", "IB", "NON-STO"),
        (None, None, "NON-STO"),
    ]
    check_rule(spark, routing.classify_stock_transfer, cases)


def test_origin_falls_back_for_hubs_and_stores_only(spark):
    cases = [
        ("CN_HUB", "HUB", "CN_HUB"),
        ("", "HUB", ""),
        (None, "HUB-RETURN", "DC_OUTBOUND"),
        (None, "RETAIL STORE", "DC_OUTBOUND"),
        (None, "OEM", None),
        (None, None, None),
    ]
    check_rule(spark, routing.resolve_origin, cases)


def test_bulk_or_parcel(spark):
    cases = [
        ("AMR", "POSTAL", "RETAIL", "PARCEL"),
        ("AMR", None, "ONLINE", "BULK"),
        ("EURO", "PARCEL", "EDUCATION", "BULK"),
        (None, "BULK", "ONLINE", "PARCEL"),
        (None, None, None, "BULK"),
    ]
    check_rule(spark, routing.classify_bulk_parcel, cases)


def test_deployment_mix(spark):
    cases = [
        (
            "Y",
            "DC_OUTBOUND",
            "LOCAL",
            "FD",
            "BULK",
            "EDUCATION",
            None,
            None,
            "OUTBOUND_BULK_EDUCATION",
        ),
        (
            "Y",
            "CN_FACTORY",
            "LOCAL",
            "DS",
            "PARCEL",
            "ONLINE",
            "CN",
            "HK",
            "LOCAL_DS_PARCEL_ONLINE",
        ),
        (
            "Y",
            None,
            "DC_Outbound",
            "FD",
            "PARCEL",
            "RETAIL",
            "US",
            "US",
            "LOCAL_FD_PARCEL_RETAIL",
        ),
        (
            "Y",
            None,
            None,
            "FD",
            "BULK",
            "RETAIL",
            "CN",
            "AE",
            "INTERNATIONAL_FD_BULK_RETAIL",
        ),
        ("Y", None, "AIR", "DS", "BULK", "RETAIL", "CN", None, None),
        ("Y", "DC_OUTBOUND", "AIR", "FD", "BULK", None, "CN", "US", None),
        ("y", "DC_OUTBOUND", "AIR", "FD", "BULK", "RETAIL", "CN", "US", None),
    ]
    check_rule(spark, routing.deployment_mix, cases)


def test_normalize_city_preserves_no_break_space_after_leading_space(spark):
    cases = [
        (f"{NO_BREAK_SPACE} shenzhen {NO_BREAK_SPACE}", "SHENZHEN"),
        (f" {NO_BREAK_SPACE}Shenzhen", f"{NO_BREAK_SPACE}SHENZHEN"),
        ("Gießen\n", "GIESSEN\n"),
        (None, None),
    ]
    check_rule(spark, normalize_city, cases)


def test_quarter_label(spark):
    check_rule(
        spark,
        fiscal_quarter_label,
        [("2026 ", " Q2", "2026Q2"), (None, "Q2", None), ("2026", None, None)],
    )


def test_quarter_offset_requires_well_formed_labels(spark):
    cases = [
        ("2026 ", " Q2", 0),
        ("2025", "Q1", -5),
        ("2027", "Q1", 3),
        ("26", "Q1", None),
        ("+026", "Q1", None),
        ("2026\n", "Q1", None),
        ("2026", "Q5", None),
        ("2026", "q1", None),
        (None, None, None),
    ]
    check_rule(
        spark,
        lambda year, quarter: rolling_quarter_offset(
            year, quarter, FiscalQuarter(2026, 2)
        ),
        cases,
    )


def test_to_sql_list_escapes_special_characters(spark):
    values = ["it's", "back\\slash", "') OR true --"]
    df = make_df(spark, "value string", [(value,) for value in (*values, "other")])
    assert [
        row.value for row in df.filter(f"value IN {to_sql_list(values)}").collect()
    ] == values


def test_fiscal_quarters_shift_across_years():
    assert str(FiscalQuarter.parse("2026Q2").shift(-5)) == "2025Q1"
    assert FiscalQuarter(2026, 4).shift(1) == FiscalQuarter(2027, 1)


@pytest.mark.parametrize(
    "make",
    [
        lambda: FiscalQuarter.parse("Q2-2026"),
        lambda: FiscalQuarter(2026, 5),
        lambda: Scope(directions="OB"),
        lambda: Scope(quarters=0),
    ],
)
def test_invalid_config_raises_value_error(make):
    with pytest.raises(ValueError):
        make()
