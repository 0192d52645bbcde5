"""Tests for the CLI, run in the shared test Spark session."""

import pytest

from haulbook.cli import main
from haulbook.maintenance.report import read_report
from haulbook.plans.catalog import JOBS
from haulbook.sources.schemas import CHARGE_FEED, CHARGES, REPORT_CHARGES
from haulbook.streaming.feed import LatestChangeStream
from tests.builders import (
    make_calendar,
    make_change,
    make_charge,
    hierarchy,
    in_quarter,
    write_file,
)
from tests.comparisons import collect_sorted_rows

pytestmark = pytest.mark.usefixtures("spark")


def test_jobs_lists_every_job_with_description(capsys):
    assert main(["jobs"]) == 0
    listed_jobs = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(listed_jobs) == list(JOBS) and all(
        description.endswith(".") for description in listed_jobs.values()
    )


def test_report_applies_cli_options(spark, tables, tmp_path):
    rows = [
        make_charge(direction="IB", costed_flag="N"),
        make_charge(product_id="P2"),
        make_charge(item_nr=20, **in_quarter(-1)),
    ]
    data = tables(charges=rows, **hierarchy(("P2", "PRD_Lamps")))
    options = "--directions OB IB --include-uncosted --quarters 1 --excluded-group prd_lamps --exclude-ignore-case"
    query_args = [
        "--view",
        "wide",
        "--sql",
        "SELECT sto_type, delivery_units FROM wide",
    ]
    assert (
        main(
            [
                "report",
                "--data",
                data,
                "--output",
                str(tmp_path / "out"),
                *query_args,
                *options.split(),
            ]
        )
        == 0
    )
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "out"))) == [
        ("STO", 5)
    ]


def test_run_writes_job_output_as_csv(spark, tables, tmp_path):
    output = str(tmp_path / "lanes")
    assert (
        main(
            [
                "run",
                "top_lanes",
                "--data",
                tables(charges=[make_charge()]),
                "--output",
                output,
                "--format",
                "csv",
            ]
        )
        == 0
    )
    assert collect_sorted_rows(
        spark.read.csv(output, header=True), "source_country", "cost_per_kg"
    ) == [("CN", "4.0")]


def test_validate_exit_code_reports_failures(tables, tmp_path):
    known_products = [{"product_id": "P1", "model": "LEGACY", "hierarchy": "PRD"}]
    for members, exit_code in ((known_products, 0), ([], 3)):
        data = tables(charges=[make_charge()], group_members=members)
        assert (
            main(["validate", "--data", data, "--output", str(tmp_path)]) == exit_code
        )


def test_spot_check_prints_requested_delivery_line(tables, capsys):
    data = tables(
        charges=[make_charge(), make_charge(delivery_id="D2", carrier_code="CHOSEN")]
    )
    assert (
        main(["spot-check", "--table", f"charges={data}/charges.parquet", "D2", "10"])
        == 0
    )
    stdout = capsys.readouterr().out
    assert "CHOSEN" in stdout and "D1" not in stdout


def test_roll_advances_stored_report_and_superseded_lists_old_directories(
    spark, tables, tmp_path, capsys
):
    data = tables(
        charges=[make_charge(item_nr=n, **in_quarter(n)) for n in (-5, 1)],
        fiscal_calendar=make_calendar(),
    )
    path_args = ["--data", data, "--output", str(tmp_path)]
    assert main(["materialize", *path_args]) == 0
    assert main(["roll", *path_args, "--to-quarter", "2026Q3"]) == 0
    assert collect_sorted_rows(
        read_report(spark, str(tmp_path)), "fiscal_qtr_year"
    ) == [("Q3-2026",)]
    capsys.readouterr()
    assert main(["superseded", str(tmp_path)]) == 0
    assert len(capsys.readouterr().out.splitlines()) == 1


def test_stored_report_can_be_validated_and_exported(spark, tables, tmp_path):
    report_path, validation_path, export_path = (
        str(tmp_path / name) for name in ("report", "verdicts", "exported")
    )
    assert (
        main(
            [
                "materialize",
                "--data",
                tables(charges=[make_charge(leg_type="XX")]),
                "--output",
                report_path,
            ]
        )
        == 0
    )
    assert (
        main(
            [
                "validate",
                "--data",
                tables(),
                "--stored-report",
                report_path,
                "--output",
                validation_path,
            ]
        )
        == 3
    )
    assert main(["export", report_path, "--output", export_path]) == 0
    assert collect_sorted_rows(spark.read.parquet(export_path)) == collect_sorted_rows(
        read_report(spark, report_path)
    )


def test_follow_processes_files_added_since_last_run(spark, tmp_path):
    output = str(tmp_path / "latest")
    for change_id in (2, 1, 3):
        write_file(
            tmp_path / "feed" / f"{change_id}.parquet",
            CHARGE_FEED.schema,
            [make_change(change_id)],
        )
        assert (
            main(
                [
                    "follow",
                    "latest_changes",
                    "--table",
                    f"charge_feed={tmp_path}/feed",
                    "--output",
                    output,
                ]
            )
            == 0
        )
    assert collect_sorted_rows(
        LatestChangeStream(spark, output).read(), "change_id"
    ) == [(3,)]


def test_drift_reports_schema_changes_and_missing_required_column(tmp_path, capsys):
    columns_by_file = {
        "old": REPORT_CHARGES.columns,
        "new": (*REPORT_CHARGES.columns, "remark"),
        "bad": ("delivery_id",),
    }
    old_path, new_path, invalid_path = (
        write_file(tmp_path / name, CHARGES.only(*columns).schema, [])
        for name, columns in columns_by_file.items()
    )
    assert main(["drift", old_path, new_path]) == 0
    assert capsys.readouterr().out == "added: remark; removed: none\n"
    assert main(["drift", old_path, invalid_path]) == 2
    assert "item_nr" in capsys.readouterr().err


def test_invalid_arguments_or_input_return_exit_code_2(empty_data, tmp_path):
    assert main(["run", "column_profile", "--data", empty_data, "--quarters", "2"]) == 2
    assert main(["run", "top_lanes", "--data", empty_data, "--quarters", "0"]) == 2
    assert main(["run", "top_lanes"]) == 2
    assert (
        main(
            ["validate", "--data", str(tmp_path / "missing"), "--output", str(tmp_path)]
        )
        == 2
    )


def test_deployed_and_restated_reports_are_registered_in_catalog(
    spark, tables, tmp_path, capsys
):
    data = tables(charges=[make_charge()], **hierarchy(("P1", "PRD_A")))
    assert main(["deploy", "--data", data, "--database", "cli", "--view", "live"]) == 0
    assert (
        main(
            [
                "restate",
                "--data",
                data,
                "--output",
                str(tmp_path),
                "--name",
                "cli.stored",
            ]
        )
        == 0
    )
    assert "2 rows" in capsys.readouterr().out
    new_session = spark.newSession()
    assert (
        collect_sorted_rows(new_session.table("cli.live"))
        == collect_sorted_rows(new_session.table("cli.stored"))
        != []
    )
