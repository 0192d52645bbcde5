"""Command-line interface. Exits with status 2 on invalid arguments or input, and 3 on a failed validation."""

import inspect
import sys
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields, replace
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from haulbook.config import DEFAULT_CONFIG, FiscalQuarter, ReportConfig, Scope
from haulbook.maintenance.report import read_report
from haulbook.operators.report_checks import failed_checks
from haulbook.plans import audits, profiling, reports, upkeep
from haulbook.plans.catalog import JOBS, Job, get_job_summary
from haulbook.plans.streams import STREAMS
from haulbook.session import build_session
from haulbook.sources.readers import Locations, resolve_table_location
from haulbook.sources.schemas import ALL_TABLES
from haulbook.sources.stored import StoredTable
from haulbook.sources.views import recreate_source_view
from haulbook.streaming.sources import read_folder_stream

EXIT_BAD_INPUT = 2
EXIT_CHECK_FAILED = 3

Command = Callable[[SparkSession, Namespace], int | None]


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    if args.command is None:
        for name, job in JOBS.items():
            print(f"{name}: {get_job_summary(job)}")
        return 0
    try:
        return args.command(build_session(args.master), args) or 0
    except (
        ValueError,
        AnalysisException,
        FileNotFoundError,
        NotADirectoryError,
    ) as error:
        print(f"haulbook: {error}", file=sys.stderr)
        return EXIT_BAD_INPUT


def _run_job(spark: SparkSession, args: Namespace) -> None:
    job, config = JOBS[args.job], _config(args)
    accepts_config = "config" in inspect.signature(job).parameters
    if config != DEFAULT_CONFIG and not accepts_config:
        raise ValueError(f"the job {args.job} takes no report settings")
    _write_or_show(
        job(
            spark,
            _build_locations(args),
            **({"config": config} if accepts_config else {}),
        ),
        args,
    )


def _report(spark: SparkSession, args: Namespace) -> None:
    report = reports.freight_report(
        spark, _build_locations(args), _config(args), args.view
    )
    _write_or_show(spark.sql(args.sql) if args.sql else report, args)


def _deploy(spark: SparkSession, args: Namespace) -> None:
    reports.deploy_report_view(
        spark, _build_locations(args), _config(args), args.database, args.view
    )
    print(f"{args.database}.{args.view} is deployed")


def _restate(spark: SparkSession, args: Namespace) -> None:
    changes = upkeep.mapping_restatement(
        spark, _build_locations(args), _config(args), args.output, args.name
    )
    print(f"{changes.count()} rows of {args.output} have changed")


def _validate(spark: SparkSession, args: Namespace) -> int:
    check_results = audits.report_validation(
        spark, _build_locations(args), _config(args), args.output, args.stored_report
    )
    check_results.orderBy("check_name").show(truncate=False)
    return EXIT_CHECK_FAILED if failed_checks(check_results) else 0


def _spot_check(spark: SparkSession, args: Namespace) -> None:
    _write_or_show(
        profiling.spot_check_item(
            spark, _build_locations(args), (args.delivery_id, args.item_nr)
        ),
        args,
    )


def _make_store_command(job: Job, *option_names: str) -> Command:
    def run_command(spark: SparkSession, args: Namespace) -> None:
        job_kwargs = {name: getattr(args, name) for name in option_names}
        result_df = job(
            spark, _build_locations(args), _config(args), args.output, **job_kwargs
        )
        print(f"{args.output} holds {result_df.count()} rows")

    return run_command


def _run_stream(spark: SparkSession, args: Namespace) -> None:
    stream = STREAMS[args.stream]
    locations = _build_locations(args)
    job = stream.build(spark, locations, _config(args), args.output)
    job.start(
        read_folder_stream(
            spark, resolve_table_location(locations, stream.source), stream.source
        ),
        args.interval,
    ).awaitTermination()


def _recreate_source_view(spark: SparkSession, args: Namespace) -> None:
    print(
        recreate_source_view(
            spark,
            args.name or "charge_source",
            args.generations,
            permanent=bool(args.name),
        )
    )


def _export(spark: SparkSession, args: Namespace) -> None:
    _write_or_show(read_report(spark, args.location), args)


def _list_superseded(spark: SparkSession, args: Namespace) -> None:
    for path in StoredTable(spark, args.location).superseded():
        print(path)


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.format(args.format).option("header", True).save(args.output)
    else:
        df.show(args.show, truncate=False)


def _build_locations(args: Namespace) -> Locations:
    if not args.data and not args.table:
        raise ValueError("name the inputs with --data or --table")
    return Locations(args.data, dict(args.table))


def _config(args: Namespace) -> ReportConfig:
    """Apply CLI overrides to the default config. Option destinations match the config field names."""

    def get_overrides(config_cls: type) -> dict:
        values = {
            field.name: getattr(args, field.name, None) for field in fields(config_cls)
        }
        return {
            name: tuple(v) if isinstance(v, list) else v
            for name, v in values.items()
            if v is not None
        }

    return replace(DEFAULT_CONFIG, **get_overrides(ReportConfig)).with_scope(
        **get_overrides(Scope)
    )


def _parse_table_location(text: str) -> tuple[str, str]:
    name, _, location = text.partition("=")
    table_names = [table.name for table in ALL_TABLES]
    if name not in table_names or not location:
        raise ArgumentTypeError(
            f"expected NAME=LOCATION with a name among {', '.join(table_names)}"
        )
    return name, location


def _input_options() -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    parser.add_argument(
        "--data",
        metavar="FOLDER",
        help="folder that holds NAME.parquet for each input table",
    )
    parser.add_argument(
        "--table",
        type=_parse_table_location,
        action="append",
        default=[],
        metavar="NAME=LOCATION",
        help="another place for one table: a Parquet path, or table:NAME for the catalog",
    )
    return parser


def _report_options() -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    add_option = parser.add_argument_group("report settings").add_argument
    add_option(
        "--directions", nargs="+", metavar="CODE", help="OB, IB or both (default: OB)"
    )
    add_option(
        "--include-uncosted",
        dest="costed_only",
        action="store_false",
        default=None,
        help="keep uncosted freight",
    )
    add_option(
        "--excluded-delivery-types",
        nargs="*",
        metavar="TYPE",
        help="delivery types to leave out",
    )
    add_option("--quarters", type=int, help="length of the window in fiscal quarters")
    add_option(
        "--last-quarter",
        type=FiscalQuarter.parse,
        metavar="QUARTER",
        help="end the window here, such as 2025Q4",
    )
    add_option(
        "--as-of",
        type=FiscalQuarter.parse,
        metavar="QUARTER",
        help="the quarter with offset 0 in the charges",
    )
    add_option(
        "--as-of-date",
        type=date.fromisoformat,
        metavar="DATE",
        help="the day from which open accruals are aged",
    )
    add_option(
        "--calendar-region", help="the region whose fiscal calendar applies to all rows"
    )
    add_option("--excluded-group", help="product group to leave out")
    add_option(
        "--exclude-ignore-case",
        action="store_true",
        default=None,
        help="match that group in any case",
    )
    add_option(
        "--backfill-ship-points",
        action="store_true",
        default=None,
        help="fill site types from the site master",
    )
    return parser


def _result_options() -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    parser.add_argument(
        "--output",
        metavar="FOLDER",
        help="a new folder for the result; without it, rows are shown",
    )
    parser.add_argument(
        "--format", choices=["parquet", "orc", "csv", "json"], default="parquet"
    )
    parser.add_argument(
        "--show", type=int, default=50, metavar="ROWS", help="how many rows to show"
    )
    return parser


def _build_parser() -> ArgumentParser:
    input_options = _input_options()
    report_options = _report_options()
    result_options = _result_options()
    storage_options = ArgumentParser(add_help=False)
    storage_options.add_argument(
        "--output", required=True, metavar="FOLDER", help="location of the stored table"
    )

    parser = ArgumentParser(
        prog="haulbook",
        description="Freight cost reporting, auditing and reconciliation.",
    )
    parser.add_argument(
        "--master", help="Spark master; by default the one that spark-submit chose"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, command: Command | None, help_text: str, *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=help_text, description=help_text, parents=parents
        )
        subparser.set_defaults(command=command)
        return subparser

    add_command("jobs", None, "List the jobs that 'run' can start.")
    run_parser = add_command(
        "run",
        _run_job,
        "Run any job and show or write its result.",
        input_options,
        report_options,
        result_options,
    )
    run_parser.add_argument("job", choices=JOBS, metavar="JOB")

    report_parser = add_command(
        "report",
        _report,
        "Publish the freight report as a view.",
        input_options,
        report_options,
        result_options,
    )
    report_parser.add_argument(
        "--view", default="freight_report", help="name of the view"
    )
    report_parser.add_argument(
        "--sql",
        help="a query over the view, whose result is delivered instead of the report",
    )

    deploy_parser = add_command(
        "deploy",
        _deploy,
        "Deploy the freight report as a permanent catalog view.",
        input_options,
        report_options,
    )
    deploy_parser.add_argument(
        "--database",
        default="freight",
        help="catalog database, which is created if need be",
    )
    deploy_parser.add_argument(
        "--view", default="freight_report", help="name of the view"
    )
    validate_parser = add_command(
        "validate",
        _validate,
        "Store seven verdicts, and fail if a check does.",
        input_options,
        report_options,
        storage_options,
    )
    validate_parser.add_argument(
        "--stored-report",
        metavar="LOCATION",
        help="check this report instead of computing one",
    )
    spot_check_parser = add_command(
        "spot-check",
        _spot_check,
        "Show every charge of one delivery line.",
        input_options,
        result_options,
    )
    spot_check_parser.add_argument("delivery_id")
    spot_check_parser.add_argument("item_nr", type=int)

    maintenance_options = (input_options, report_options, storage_options)
    catalog_options = ArgumentParser(add_help=False, parents=maintenance_options)
    catalog_options.add_argument(
        "--name",
        help="also show the stored report in the catalog under this name, from now on",
    )
    add_command(
        "materialize",
        _make_store_command(upkeep.materialize_report, "name"),
        "Store the report by quarter.",
        catalog_options,
    )
    add_command(
        "merge",
        _make_store_command(upkeep.merge_charge_feed),
        "Update stored charges.",
        *maintenance_options,
    )
    add_command(
        "refresh",
        _make_store_command(upkeep.refresh_report, "name"),
        "Apply the feed to a stored report.",
        catalog_options,
    )
    roll_parser = add_command(
        "roll",
        _make_store_command(upkeep.roll_report_window, "to_quarter", "name"),
        "Move the window.",
        catalog_options,
    )
    roll_parser.add_argument(
        "--to-quarter",
        type=FiscalQuarter.parse,
        required=True,
        help="the window's new last quarter",
    )

    add_command(
        "restate",
        _restate,
        "Restate a stored report with new hierarchy or mapping tables.",
        catalog_options,
    )
    follow_parser = add_command(
        "follow",
        _run_stream,
        "Keep a table current from the files that land in a folder.",
        *maintenance_options,
    )
    follow_parser.add_argument("stream", choices=STREAMS)
    follow_parser.add_argument(
        "--interval", help="keep running with this trigger, such as '5 minutes'"
    )

    drift_parser = add_command(
        "drift",
        _recreate_source_view,
        "Tell which columns the newest generation of charge files added or removed.",
    )
    drift_parser.add_argument(
        "generations", nargs="+", metavar="LOCATION", help="oldest first"
    )
    drift_parser.add_argument(
        "--name",
        help="also keep a view of all generations in the catalog under this name",
    )
    export_parser = add_command(
        "export",
        _export,
        "Show a stored report, or write it as plain files.",
        result_options,
    )
    export_parser.add_argument("location")
    superseded_parser = add_command(
        "superseded",
        _list_superseded,
        "List the folders and files that a stored table no longer uses.",
    )
    superseded_parser.add_argument("location")
    return parser
