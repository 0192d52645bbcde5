"""Tests for schema enforcement on read, source schema drift and scratch space."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.types import StructType

from haulbook import Locations
from haulbook.plans import items, profiling, reports
from haulbook.plans.steps.charges import passthrough_view
from haulbook.sources.conform import MissingColumnsError, conform_schema
from haulbook.sources.file_columns import find_incomplete_files
from haulbook.sources.filesystem import Folder
from haulbook.sources.readers import scan_charges, scan_lookup
from haulbook.sources.schemas import CHARGES, REPORT_CHARGES
from haulbook.sources.views import SchemaDrift, recreate_source_view
from haulbook.sources.workspace import Scratch, materialize, get_shared_folder
from tests.builders import make_charge, make_charges_df, make_df, write_file
from tests.comparisons import collect_sorted_rows, sum_scan_metric


def test_columns_resolve_by_name_despite_order_case_type_width_or_extra_columns(
    spark, tables, tmp_path
):
    required_df = make_charges_df(spark, [make_charge()]).select(
        *reversed(REPORT_CHARGES.columns)
    )
    drifted_df = required_df.withColumns(
        {"qty": required_df.qty.cast("int"), "surprise": required_df.qty}
    )
    drifted_df.withColumnRenamed("leg_type", "LEG_TYPE").write.parquet(
        str(tmp_path / "drifted")
    )
    locations = Locations(tables(), {"charges": str(tmp_path / "drifted")})
    assert scan_charges(spark, locations).schema == REPORT_CHARGES.schema
    assert len(REPORT_CHARGES.columns) == 32
    assert collect_sorted_rows(
        reports.freight_report(spark, locations),
        "delivery_units",
        "accrual_cost_fl_usd",
    ) == [(5, 10)]


def test_error_lists_all_missing_required_columns(spark, tables):
    make_charges_df(spark, [make_charge()]).drop(
        "qty", "leg_type", "remark"
    ).createOrReplaceTempView("thinned")
    with pytest.raises(MissingColumnsError, match="charges lacks .*: leg_type, qty$"):
        reports.freight_report(spark, Locations(tables(), {"charges": "table:thinned"}))


def test_unknown_lookup_or_missing_location_raises(spark, empty_data):
    with pytest.raises(ValueError, match="unknown lookup"):
        scan_lookup(spark, empty_data, "tariffs")
    with pytest.raises(ValueError, match="no location .* charges"):
        scan_charges(spark, Locations())


def test_conform_schema_renames_casts_reorders_and_applies_defaults(spark):
    source_df = make_df(spark, "extra int, qty string, tag string", [(1, "7", "given")])
    target_schema = StructType.fromDDL("tag string, units long, flag int, note string")
    defaults = {"tag": "unused", "flag": 0, "note": None}
    conformed_df = conform_schema(source_df, target_schema, {"qty": "units"}, defaults)
    assert conformed_df.dtypes == [
        ("tag", "string"),
        ("units", "bigint"),
        ("flag", "int"),
        ("note", "string"),
    ]
    assert collect_sorted_rows(conformed_df) == [("given", 7, 0, None)]
    with pytest.raises(MissingColumnsError, match="units"):
        conform_schema(source_df, target_schema, defaults=defaults)


def test_recreated_view_allows_schema_drift_but_rejects_dropped_required_column(
    spark, tmp_path
):
    charges_df = make_charges_df(
        spark, [make_charge(remark="new", fuel_charge_type="old")]
    )
    first_path, second_path, invalid_path = (
        str(tmp_path / name) for name in ("first", "second", "broken")
    )
    charges_df.drop("remark").write.parquet(first_path)
    charges_df.select(*reversed(CHARGES.columns)).drop(
        "fuel_charge_type"
    ).write.parquet(second_path)
    charges_df.drop("qty").write.parquet(invalid_path)

    assert recreate_source_view(spark, "source", [first_path]) == SchemaDrift()
    assert "remark" not in spark.table("source").columns
    assert recreate_source_view(
        spark, "source", [first_path, second_path]
    ) == SchemaDrift(("remark",), ("fuel_charge_type",))
    with pytest.raises(MissingColumnsError, match="qty"):
        recreate_source_view(spark, "source", [first_path, second_path, invalid_path])
    assert collect_sorted_rows(
        spark.table("source"), "fuel_charge_type", "remark", "qty"
    ) == [("old", None, 5), (None, "new", 5)]


def make_session_stub(master: str, conf: dict):
    """Return a minimal SparkSession stub for ``get_shared_folder``."""
    return SimpleNamespace(
        conf=conf,
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )


def test_shared_folder_must_be_configured_on_a_cluster():
    assert (
        get_shared_folder(
            make_session_stub("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )
    assert get_shared_folder(make_session_stub("local[2]", {})).startswith("file://")
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            get_shared_folder(make_session_stub(master, {}))


def test_materialize_writes_to_shared_folder(spark):
    materialized_df = materialize(spark.range(3), "numbers")
    assert collect_sorted_rows(materialized_df) == [(0,), (1,), (2,)]
    assert all(
        f"/{Path(get_shared_folder(spark)).name}/" in file_uri
        for file_uri in materialized_df.inputFiles()
    )


def test_cleanup_deletes_only_scratch_space(spark, tmp_path):
    with Scratch(spark, "test") as scratch:
        scratch_file = Path(
            urlparse(scratch.store(spark.range(1)).inputFiles()[0]).path
        )
        assert scratch_file.exists()
    assert not scratch_file.exists()
    Folder(spark, str(tmp_path)).remove_if_made_by_this_run()
    assert tmp_path.exists()


def write_charges_with_incomplete_file(
    data_dir: Path, incomplete_file_number: int, *missing_columns: str
) -> str:
    """Write two charge files, omitting ``missing_columns`` from one, and return the input directory."""
    for file_number in (1, 2):
        table = CHARGES.only(
            *(
                name
                for name in CHARGES.columns
                if file_number != incomplete_file_number or name not in missing_columns
            )
        )
        row = {
            name: value
            for name, value in make_charge(remark="fragile").items()
            if name in table.columns
        }
        write_file(
            data_dir / "charges.parquet" / f"{file_number}.parquet", table.schema, [row]
        )
    return str(data_dir)


@pytest.mark.parametrize("incomplete", [1, 2])
@pytest.mark.parametrize(
    "lost",
    [
        "accrual_cost_usd",
        "direction",
        "qty",
        "rolling_quarter",
        "ship_date",
        "loaded_at",
    ],
)
def test_required_column_missing_from_any_file_raises(
    spark, tmp_path, incomplete, lost
):
    with pytest.raises(
        MissingColumnsError, match=rf": {lost} \(in .*{incomplete}\.parquet"
    ):
        scan_charges(
            spark,
            write_charges_with_incomplete_file(tmp_path, incomplete, lost),
            "ship_date",
            "loaded_at",
        )


@pytest.mark.parametrize(
    "split_by", [[], ["fiscal_qtr_year"]], ids=["flat", "partitioned"]
)
def test_complete_files_are_validated_without_scanning_rows(spark, tmp_path, split_by):
    path = str(tmp_path / "complete")
    make_charges_df(spark, [make_charge(), make_charge(qty=None)]).write.partitionBy(
        split_by
    ).parquet(path)
    assert (
        sum_scan_metric(
            find_incomplete_files(spark.read.parquet(path), path, REPORT_CHARGES),
            "numOutputRows",
        )
        == 0
    )
    assert collect_sorted_rows(
        scan_charges(spark, Locations(tables={"charges": path})), "qty"
    ) == [(5,), (None,)]


def test_optional_column_may_be_missing_from_a_file(spark, tmp_path):
    totals = collect_sorted_rows(
        items.delivery_items(
            spark, write_charges_with_incomplete_file(tmp_path, 2, "remark")
        ),
        "accrual_cost_total_usd",
    )
    assert totals == [(20,)]


@pytest.mark.parametrize("incomplete", [1, 2])
def test_column_present_in_only_some_files_is_passed_through_and_profiled(
    spark, tmp_path, incomplete
):
    data_dir = write_charges_with_incomplete_file(tmp_path, incomplete, "remark")
    assert collect_sorted_rows(passthrough_view(spark, data_dir), "remark") == [
        ("fragile",),
        (None,),
    ]
    assert ("remark",) in collect_sorted_rows(
        profiling.column_profile(spark, data_dir), "column_name"
    )


def test_permanent_source_view_exposes_all_schema_versions_to_other_sessions(
    spark, tmp_path
):
    old_path = write_file(
        tmp_path / "older.parquet", CHARGES.only("qty").schema, [{"qty": 1}]
    )
    new_path = (
        f"{write_charges_with_incomplete_file(tmp_path, 1, 'remark')}/charges.parquet"
    )
    recreate_source_view(
        spark, "costing.charge_source", [old_path, new_path], permanent=True
    )
    actual_rows = collect_sorted_rows(
        spark.newSession().table("costing.charge_source"), "qty", "remark"
    )
    assert actual_rows == [(1, None), (5, "fragile"), (5, None)]
