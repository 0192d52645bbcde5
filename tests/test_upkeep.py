"""Verify that incremental charge and report updates match a full rebuild, regardless of batching or replays."""

import random
from contextlib import contextmanager
from pathlib import Path

import pytest

from haulbook import FiscalQuarter, Locations, ReportConfig
from haulbook.layout import CHARGE_KEY
from haulbook.maintenance.charges import ChargeStore
from haulbook.maintenance.keyed import RangedTable
from haulbook.maintenance.quarters import QuarterPartitionedTable
from haulbook.maintenance.report import find_scope_crossing_lines, read_report
from haulbook.plans import reports, upkeep
from haulbook.plans.upkeep_sql import MERGE_CHARGE_FEED_SQL, REFRESH_REPORT_SQL
from haulbook.sources.filesystem import Folder
from haulbook.sources.readers import read_table
from haulbook.sources.schemas import (
    CHARGE_FEED,
    CHARGES,
    FISCAL_CALENDAR,
    NAMED_CHARGES,
    NAMED_FEED,
)
from haulbook.sources.stored import StoredTable
from haulbook.sources.workspace import Scratch
from tests.builders import (
    make_calendar,
    make_change,
    make_charge,
    make_charges_df,
    quarter_start_date,
    hierarchy,
    in_quarter,
    with_legacy_hierarchy,
    write_file,
)
from tests.comparisons import (
    assert_matches_sql,
    get_formatted_plan,
    collect_sorted_rows,
    shuffled_columns,
)

UNITS = ("fiscal_qtr_year", "delivery_units")


def quarter_folders(spark, location) -> dict[str, str]:
    return QuarterPartitionedTable(spark, str(location)).folders()


def write_feed_batches(spark, data: str, output_dir, num_batches: int) -> list[str]:
    """Randomly split the charge feed into Parquet batch files and return their paths."""
    rows = [row.asDict() for row in read_table(spark, data, CHARGE_FEED).collect()]
    random.Random(num_batches).shuffle(rows)
    return [
        write_file(
            output_dir / f"feed-{n}.parquet", CHARGE_FEED.schema, rows[n::num_batches]
        )
        for n in range(num_batches)
    ]


@contextmanager
def stopped_before_report_commit(monkeypatch):
    """Interrupt a job after it writes the report's data files but before it commits them."""
    original_create_text = Folder.create_text

    def fail_on_commit(folder, name, text, draft_name):
        if '"provenance"' in text:
            raise InterruptedError
        original_create_text(folder, name, text, draft_name)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "create_text", fail_on_commit)
        yield


def test_calendar_region_and_as_of_quarter_are_configurable(spark, tables):
    data = tables(charge_feed=[make_change(1)], fiscal_calendar=make_calendar())
    config = ReportConfig(calendar_region="PAC", as_of=FiscalQuarter(2027, 1))
    prepared_df = upkeep.prepared_charges(spark, data, config)
    assert collect_sorted_rows(prepared_df, "fiscal_qtr_year", "rolling_quarter") == [
        ("Q3-2026", -2)
    ]


def test_merge_handles_out_of_order_and_replayed_batches(spark, rough_data, tmp_path):
    batches = write_feed_batches(spark, rough_data, tmp_path, 3)
    for batch in (*batches, batches[0]):
        store = ChargeStore(spark, str(tmp_path / "store"))
        store.initialize(read_table(spark, rough_data, CHARGES))
        store.merge(
            spark.read.parquet(batch), read_table(spark, rough_data, FISCAL_CALENDAR)
        )
    assert_matches_sql(store.read(), rough_data, MERGE_CHARGE_FEED_SQL)


def test_merge_rewrites_only_affected_files_and_returns_plain_scan(
    spark, tables, tmp_path, as_if_huge
):
    for item_nr in (1, 2):
        write_file(
            tmp_path / "charges" / f"{item_nr}.parquet",
            CHARGES.schema,
            [make_charge(item_nr=item_nr)],
        )

    def merge(*changes):
        data = Locations(
            tables(charge_feed=changes), {"charges": str(tmp_path / "charges")}
        )
        return upkeep.merge_charge_feed(spark, data, output=str(tmp_path / "store"))

    before_df = merge()
    after_df = merge(make_change(1, item_nr=1, qty=6))
    assert collect_sorted_rows(after_df, "item_nr", "qty") == [(1, 6), (2, 5)]
    assert len(set(before_df.inputFiles()) & set(after_df.inputFiles())) == 1
    assert "Join" not in get_formatted_plan(
        after_df
    ) and "Exchange" not in get_formatted_plan(after_df)


def test_large_feed_merge_shuffles_only_charge_key_columns(
    spark, rough_data, as_if_many_keys, rewritten
):
    assert_matches_sql(
        upkeep.merge_charge_feed(spark, rough_data), rough_data, MERGE_CHARGE_FEED_SQL
    )
    assert shuffled_columns(rewritten[-1]) & set(CHARGES.columns) == set(CHARGE_KEY)


def test_stale_change_does_not_restore_deleted_charge(spark, tables, tmp_path):
    def merge(*changes):
        data = tables(
            charges=[make_charge(leg_type=None)] * 2 + [make_charge()] * 2,
            charge_feed=changes,
        )
        return collect_sorted_rows(
            upkeep.merge_charge_feed(spark, data, output=str(tmp_path)),
            "leg_type",
            "qty",
        )

    unchanged_rows = [("FL", 5)] * 2
    assert merge(make_change(5, leg_type=None, delete_ind=None)) == unchanged_rows
    assert merge(make_change(4, leg_type=None, qty=4)) == unchanged_rows
    assert merge(make_change(6, leg_type=None, qty=None)) == [
        *unchanged_rows,
        (None, None),
    ]


def test_materialize_overwrites_report_atomically_despite_interruption(
    spark, tables, tmp_path, monkeypatch
):
    def assert_committed_rows(*expected):
        catalog_df = spark.newSession().sql("SELECT * FROM finance.freight")
        assert collect_sorted_rows(catalog_df) == collect_sorted_rows(
            read_report(spark, str(tmp_path))
        )
        assert collect_sorted_rows(catalog_df, *UNITS) == list(expected)

    old_data = tables(charges=[make_charge(**in_quarter(-1))])
    new_data = tables(charges=[make_charge(qty=6)])
    upkeep.materialize_report(
        spark, old_data, output=str(tmp_path), name="finance.freight"
    )
    with stopped_before_report_commit(monkeypatch):
        upkeep.materialize_report(spark, new_data, output=str(tmp_path))
    assert_committed_rows(("Q1-2026", 5))
    assert collect_sorted_rows(
        upkeep.materialize_report(spark, new_data, output=str(tmp_path)), *UNITS
    ) == [("Q2-2026", 6)]
    assert_committed_rows(("Q2-2026", 6))


def test_materialize_refresh_and_roll_update_same_table(spark, tables, tmp_path):
    rows = [make_charge(item_nr=n, **in_quarter(n)) for n in (-5, -2, 0)]
    data = tables(
        charges=rows,
        charge_feed=[make_change(1, item_nr=0, qty=6)],
        fiscal_calendar=make_calendar(),
    )
    upkeep.materialize_report(spark, data, output=str(tmp_path), name="one_table")
    initial_folders = quarter_folders(spark, tmp_path)
    upkeep.refresh_report(spark, data, output=str(tmp_path))
    refreshed_folders = quarter_folders(spark, tmp_path)
    assert [
        quarter
        for quarter in initial_folders
        if initial_folders[quarter] != refreshed_folders[quarter]
    ] == ["Q2-2026"]
    upkeep.roll_report_window(spark, data, output=str(tmp_path))
    assert quarter_folders(spark, tmp_path) == {
        quarter: refreshed_folders[quarter] for quarter in ("Q4-2025", "Q2-2026")
    }
    assert collect_sorted_rows(spark.newSession().table("one_table"), *UNITS) == [
        ("Q2-2026", 6),
        ("Q4-2025", 5),
    ]


def test_as_of_quarter_mismatch_raises_until_report_is_rematerialized(
    spark, tables, tmp_path
):
    data = tables(charges=[make_charge()])
    new_config = ReportConfig(as_of=FiscalQuarter(2026, 3))
    for job in (upkeep.refresh_report, upkeep.merge_charge_feed):
        job(spark, data, output=str(tmp_path / job.__name__))
        with pytest.raises(ValueError, match="from 2026Q2, not from 2026Q3"):
            job(spark, data, new_config, output=str(tmp_path / job.__name__))

    data = tables(charges=[make_charge(qty=7, rolling_quarter=-1)])
    output = str(tmp_path / "refresh_report")
    upkeep.materialize_report(spark, data, new_config, output)
    assert collect_sorted_rows(
        upkeep.refresh_report(spark, data, new_config, output), *UNITS
    ) == [("Q2-2026", 7)]


def test_refresh_does_not_require_unused_columns(spark, tables):
    data = Path(tables(fiscal_calendar=make_calendar()))
    for table, row in (
        (NAMED_CHARGES, make_charge()),
        (NAMED_FEED, make_change(1, qty=6)),
    ):
        assert "remark" not in table.columns
        write_file(
            data / f"{table.name}.parquet",
            table.schema,
            [{name: row.get(name) for name in table.columns}],
        )
    assert collect_sorted_rows(upkeep.refresh_report(spark, data), *UNITS) == [
        ("Q2-2026", 6)
    ]


def test_feed_restatement_matches_refresh_deltas(spark, rough_data):
    def get_base_totals(report_df):
        return (
            report_df.filter("proxy_flag = 0")
            .selectExpr("sum(delivery_units)", "sum(accrual_cost_total_usd)")
            .first()
        )

    before, after = (
        get_base_totals(job(spark, rough_data))
        for job in (reports.freight_report, upkeep.refresh_report)
    )
    preview_df = upkeep.feed_restatement(spark, rough_data).selectExpr(
        "sum(units_change)", "sum(accrual_change_usd)"
    )
    assert preview_df.first() == (after[0] - before[0], after[1] - before[1])


def test_incremental_refresh_with_interruption_matches_full_rebuild(
    spark, rough_data, tmp_path, monkeypatch
):
    batches = write_feed_batches(spark, rough_data, tmp_path, 2)
    first_data, second_data = (
        Locations(rough_data, {"charge_feed": batch}) for batch in batches
    )
    output = str(tmp_path / "report")
    upkeep.refresh_report(spark, first_data, output=output)
    with stopped_before_report_commit(monkeypatch):
        upkeep.refresh_report(spark, second_data, output=output)
    assert_matches_sql(
        upkeep.refresh_report(spark, second_data, output=output),
        rough_data,
        REFRESH_REPORT_SQL,
    )


def test_refresh_rewrites_only_affected_quarter_partitions(spark, tables, tmp_path):
    base_tables = {
        "charges": [make_charge(item_nr=-n, **in_quarter(n)) for n in (-3, -2, -1)],
        "fiscal_calendar": make_calendar(),
    }
    upkeep.refresh_report(spark, tables(**base_tables), output=str(tmp_path))
    folders_before = quarter_folders(spark, tmp_path)

    moved = make_change(1, item_nr=1, ship_date=quarter_start_date(0), qty=6)
    deleted = make_change(2, item_nr=2, delete_ind="D")
    data = tables(charge_feed=[moved, deleted], **base_tables)
    assert collect_sorted_rows(
        upkeep.refresh_report(spark, data, output=str(tmp_path)), *UNITS
    ) == [("Q2-2026", 6), ("Q3-2025", 5)]
    folders_after = quarter_folders(spark, tmp_path)
    assert (
        sorted(folders_after) == ["Q2-2026", "Q3-2025"]
        and folders_after["Q3-2025"] == folders_before["Q3-2025"]
    )

    upkeep.refresh_report(spark, data, output=str(tmp_path))
    assert quarter_folders(spark, tmp_path) == folders_after


def test_changed_lines_with_many_keys_does_not_shuffle_charges(
    spark, tables, tmp_path, as_if_many_keys
):
    data = tables(
        charges=[make_charge(), make_charge(leg_type="SEG1"), make_charge(item_nr=20)],
        charge_feed=[make_change(1, qty=6)],
    )
    upkeep.merge_charge_feed(spark, data, output=str(tmp_path))
    before_df, after_df = ChargeStore(spark, str(tmp_path)).changed_lines(0)
    assert "product_id" not in shuffled_columns(before_df) | shuffled_columns(after_df)
    assert collect_sorted_rows(before_df, "leg_type", "qty") == [("FL", 5), ("SEG1", 5)]
    assert collect_sorted_rows(after_df, "leg_type", "qty") == [("FL", 6), ("SEG1", 5)]


def test_initial_refresh_fingerprints_charges_once_and_reuses_hierarchy(
    spark, tables, collected
):
    def count_scans(path_suffix: str) -> int:
        return sum(
            any(file.endswith(path_suffix) for file in df.inputFiles())
            for df in collected
        )

    data = tables(
        charges=[make_charge()],
        charge_feed=[make_change(1, qty=6)],
        fiscal_calendar=make_calendar(),
    )
    assert collect_sorted_rows(upkeep.refresh_report(spark, data), *UNITS) == [
        ("Q2-2026", 6)
    ]
    assert (count_scans("/charges.parquet"), count_scans("/group_members.parquet")) == (
        1,
        0,
    )


def test_changed_lines_results_do_not_rescan_charge_copy(spark, tables, tmp_path):
    rows = [
        *[make_charge(leg_type=None), make_charge(), make_charge(leg_type="SEG1")] * 2,
        make_charge(item_nr=20),
    ]
    for changes in (
        [make_change(1, qty=6), make_change(2, leg_type=None, delete_ind=None)],
        [
            make_change(3, qty=7),
            make_change(3, qty=7),
            make_change(4, item_nr=30, leg_type=None),
            make_change(5, item_nr=None),
        ],
    ):
        upkeep.merge_charge_feed(
            spark, tables(charges=rows, charge_feed=changes), output=str(tmp_path)
        )
    store = ChargeStore(spark, str(tmp_path))
    before_df, after_df = store.changed_lines(0)
    assert not any(
        "/copy/" in file for file in (*before_df.inputFiles(), *after_df.inputFiles())
    )
    assert collect_sorted_rows(before_df, "leg_type") == [
        ("FL",),
        ("FL",),
        ("SEG1",),
        ("SEG1",),
        (None,),
        (None,),
    ]
    assert collect_sorted_rows(after_df, "leg_type", "qty") == [
        ("FL", 7),
        ("SEG1", 5),
        ("SEG1", 5),
        (None, 5),
    ]
    assert collect_sorted_rows(after_df) == collect_sorted_rows(
        store.read().filter("item_nr <> 20")
    )


def test_changed_lines_excludes_changes_from_interrupted_merge(
    spark, tables, tmp_path, monkeypatch
):
    def merge(*changes):
        upkeep.merge_charge_feed(
            spark,
            tables(charges=[make_charge()], charge_feed=changes),
            output=str(tmp_path),
        )

    def fail_on_copy_rewrite(table, *args):
        if table.location.endswith("/copy"):
            raise InterruptedError
        original_rewrite(table, *args)

    original_rewrite = RangedTable.rewrite
    merge(make_change(1, qty=6))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(RangedTable, "rewrite", fail_on_copy_rewrite)
        merge(make_change(2, qty=7))
    before_df, after_df = ChargeStore(spark, str(tmp_path)).changed_lines(0)
    assert (
        collect_sorted_rows(before_df, "qty"),
        collect_sorted_rows(after_df, "qty"),
    ) == ([(5,)], [(6,)])


def test_lookup_change_triggers_full_refresh(spark, tables, tmp_path):
    def refresh(region: str, *changes):
        data = tables(
            charges=[make_charge(), make_charge(item_nr=20, **in_quarter(-1))],
            charge_feed=changes,
            country_forecast=[{"country": "US", "country_fcst": region}],
            fiscal_calendar=make_calendar(),
        )
        return collect_sorted_rows(
            upkeep.refresh_report(spark, data, output=str(tmp_path)),
            "country_fcst",
            "delivery_units",
        )

    assert refresh("WEST") == [("WEST", 5), ("WEST", 5)]
    assert refresh("EAST", make_change(1, qty=6)) == [("EAST", 5), ("EAST", 6)]


def test_roll_drops_adds_and_restates_only_lines_crossing_window_boundary(
    spark, tables, tmp_path, monkeypatch
):
    boundary_charges = [
        make_charge(item_nr=99, qty=qty, **in_quarter(offset))
        for qty, offset in ((50, -5), (40, -4))
    ]
    data = tables(
        charges=[
            *(make_charge(item_nr=n, **in_quarter(n)) for n in (-5, -2, 1, 2)),
            *boundary_charges,
        ]
    )

    def roll_to(quarter_label: str):
        rolled_df = upkeep.roll_report_window(
            spark,
            data,
            output=str(tmp_path),
            to_quarter=FiscalQuarter.parse(quarter_label),
        )
        return collect_sorted_rows(rolled_df, *UNITS)

    assert roll_to("2026Q2") == [("Q1-2025", 5), ("Q2-2025", 50), ("Q4-2025", 5)]
    folders_before = quarter_folders(spark, tmp_path)
    with stopped_before_report_commit(monkeypatch):
        roll_to("2026Q3")
    assert roll_to("2026Q3") == [("Q2-2025", 40), ("Q3-2026", 5), ("Q4-2025", 5)]
    folders_after = quarter_folders(spark, tmp_path)
    assert folders_after["Q4-2025"] == folders_before["Q4-2025"]
    roll_to("2026Q3")
    assert quarter_folders(spark, tmp_path) == folders_after


def test_roll_pivots_only_lines_with_charges_entering_or_leaving_scope(spark):
    offsets = {1: [-5], 2: [-5, -4], 3: [-4, -3], 4: [0, 1, 2], 5: [-6]}
    charges_df = make_charges_df(
        spark,
        [
            make_charge(item_nr=n, **in_quarter(offset))
            for n in offsets
            for offset in offsets[n]
        ],
    )
    old_scope = ReportConfig().scope
    new_scope = ReportConfig().with_scope(last_quarter=FiscalQuarter(2026, 3)).scope
    with Scratch(spark, "test") as scratch:
        crossing_rows = collect_sorted_rows(
            find_scope_crossing_lines(charges_df, old_scope, new_scope, scratch),
            "item_nr",
            "rolling_quarter",
        )
    assert crossing_rows == [(1, -5), (2, -5), (2, -4), (4, 0), (4, 1)]


def test_roll_leaves_no_stale_quarter_after_same_size_source_overwrite(
    spark, tables, tmp_path
):
    data, file_sizes = Path(tables()), set()
    for units, quarter in ((5, FiscalQuarter(2026, 3)), (6, FiscalQuarter(2026, 4))):
        file_sizes.add(
            Path(
                write_file(
                    data / "charges.parquet", CHARGES.schema, [make_charge(qty=units)]
                )
            )
            .stat()
            .st_size
        )
        rolled_df = upkeep.roll_report_window(
            spark, data, output=str(tmp_path), to_quarter=quarter
        )
        assert collect_sorted_rows(rolled_df, *UNITS) == [("Q2-2026", units)]
    assert len(file_sizes) == 1


def test_roll_preserves_merged_changes_and_refresh_preserves_window(
    spark, tables, tmp_path
):
    base_tables = {
        "charges": [make_charge(), make_charge(item_nr=20, **in_quarter(-5))],
        "fiscal_calendar": make_calendar(),
    }
    output = str(tmp_path)
    upkeep.refresh_report(
        spark, tables(charge_feed=[make_change(1, qty=6)], **base_tables), output=output
    )
    assert collect_sorted_rows(
        upkeep.roll_report_window(spark, tables(**base_tables), output=output), *UNITS
    ) == [("Q2-2026", 6)]
    new_changes = [
        make_change(2, item_nr=20, ship_date=quarter_start_date(-5)),
        make_change(3, item_nr=30, ship_date=quarter_start_date(1)),
    ]
    refreshed_df = upkeep.refresh_report(
        spark, tables(charge_feed=new_changes, **base_tables), output=output
    )
    assert collect_sorted_rows(refreshed_df, *UNITS) == [("Q2-2026", 6), ("Q3-2026", 5)]


def test_interrupted_mapping_restatement_returns_changed_rows_on_retry(
    spark, tables, tmp_path, monkeypatch
):
    def raise_interrupted(*_args):
        raise InterruptedError

    rows = [make_charge(product_id=product) for product in ("P1", "P2", "P3")]
    output = str(tmp_path)
    upkeep.materialize_report(
        spark, tables(charges=rows, **hierarchy(("P2", "PRD_OLD"))), output=output
    )
    new_data = tables(charges=rows, **hierarchy(("P1", "PRD_NEW"), ("P2", "PRD_NEW")))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(StoredTable, "replace", raise_interrupted)
        upkeep.mapping_restatement(spark, new_data, output=output)
    for _ in range(2):
        changes_df = upkeep.mapping_restatement(spark, new_data, output=output)
        expected = [
            ("added", "PRD_NEW", 10),
            ("changed", None, -5),
            ("removed", "PRD_OLD", -5),
        ]
        assert (
            collect_sorted_rows(
                changes_df, "change_kind", "product_group", "delivery_units"
            )
            == expected
        )
    assert collect_sorted_rows(
        read_report(spark, output), "product_group", "delivery_units"
    ) == [("PRD_NEW", 10), (None, 5)]


def test_mapping_restatement_is_empty_when_hierarchy_assignments_match(spark, tables):
    data = tables(
        charges=[make_charge()],
        **with_legacy_hierarchy(hierarchy(("P1", "PRD_A")), ("P1", "PRD_A")),
    )
    assert collect_sorted_rows(upkeep.mapping_restatement(spark, data)) == []
