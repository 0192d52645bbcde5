"""Test exactly-once stream processing across restarts, regardless of micro-batch order and boundaries."""

import os
import random
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import StreamingQueryException

from haulbook import ReportConfig
from haulbook.plans import streams_sql
from haulbook.plans.streams import STREAMS
from haulbook.sources.conform import MissingColumnsError
from haulbook.sources.filesystem import Folder
from haulbook.sources.readers import read_table
from haulbook.sources.schemas import CHARGES, REPORT_CHARGES
from haulbook.sources.stored import StoredTable
from haulbook.sources.workspace import get_shared_folder
from haulbook.streaming.items import DeliveryItemStream
from haulbook.streaming.sinks import STATE_SETTINGS
from haulbook.streaming.sources import read_folder_stream, replay_table
from tests.builders import (
    make_charge,
    make_charges_df,
    hierarchy,
    in_quarter,
    write_file,
)
from tests.comparisons import assert_matches_sql, collect_sorted_rows


class LandingZone:
    """Source directory for a file stream. Each run rebuilds the job to simulate an application restart."""

    def __init__(self, spark, name: str, data: str, base_dir) -> None:
        self._spark = spark
        self._stream = STREAMS[name]
        self._data = data
        self._folder = base_dir
        self._files = 0

    def add(self, rows) -> None:
        self._files += 1
        projected_rows = [
            {name: row.get(name) for name in self._stream.source.columns}
            for row in rows
        ]
        write_file(
            self._folder / "landing" / f"{self._files}.parquet",
            self._stream.source.schema,
            projected_rows,
        )

    def run(self):
        job = self._stream.build(
            self._spark, self._data, ReportConfig(), str(self._folder / "output")
        )
        job.start(
            read_folder_stream(
                self._spark, str(self._folder / "landing"), self._stream.source
            )
        ).awaitTermination()
        return job.read()


@pytest.mark.parametrize(
    "name, commits_before_stop",
    [*((name, 1) for name in STREAMS), ("delivery_items", 0), ("freight_report", 2)],
)
def test_stream_recovers_from_mid_batch_failure(
    spark, rough_data, tmp_path, monkeypatch, name, commits_before_stop
):
    rows = [
        row.asDict()
        for row in read_table(spark, rough_data, STREAMS[name].source).collect()
    ]
    random.Random(name).shuffle(rows)
    landing = LandingZone(spark, name, rough_data, tmp_path)
    landing.add(rows[0::3])
    landing.run()

    original_create_text = Folder.create_text
    commits = []

    def commit_then_fail(*args):
        if len(commits) < commits_before_stop:
            commits.append(original_create_text(*args))
        if len(commits) == commits_before_stop:
            raise InterruptedError("stopped on purpose")

    landing.add(rows[1::3])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped on purpose"
    ):
        patch.setattr(Folder, "create_text", commit_then_fail)
        landing.run()

    landing.add(rows[2::3])
    assert_matches_sql(
        landing.run(), rough_data, getattr(streams_sql, f"STREAM_{name.upper()}_SQL")
    )


def test_late_arriving_leg_reclassifies_item_and_retracts_old_rows(
    spark, tables, tmp_path
):
    data_dir = tables(
        origin_forecast=[
            {
                "source_city": "SHENZHEN",
                "ship_point_type": "HUB",
                "origin_fcst": "CN_HUB",
            }
        ],
        proxy_countries=[{"from_country": "US", "to_country": "CA"}],
    )
    columns = (
        "fiscal_qtr_year",
        "bulk_parcel",
        "proxy_flag",
        "delivery_units",
        "accrual_cost_total_usd",
    )
    landing = LandingZone(spark, "freight_report", data_dir, tmp_path)
    landing.add([make_charge(leg_type="SEG1", **in_quarter(-1))])
    assert collect_sorted_rows(landing.run(), *columns) == [
        ("Q1-2026", "BULK", 0, 5, 10),
        ("Q1-2026", "BULK", 1, 5, 10),
    ]
    landing.add([make_charge(carrier_type="Parcel")])
    assert collect_sorted_rows(landing.run(), *columns) == [
        ("Q2-2026", "PARCEL", 0, 5, 20)
    ]


def test_stream_handles_out_of_scope_batches_duplicate_charges_and_null_keys(
    spark, tables, tmp_path
):
    landing = LandingZone(spark, "freight_report", tables(), tmp_path)
    null_key_charge = make_charge(product_id=None, fiscal_qtr_year=None)
    for batch, expected in (
        ([null_key_charge], [(None, 5, 10)]),
        ([make_charge(costed_flag="N")], [(None, 5, 10)]),
        (
            [null_key_charge, null_key_charge, make_charge()],
            [("Q2-2026", 5, 10), (None, 5, 30)],
        ),
    ):
        landing.add(batch)
        assert (
            collect_sorted_rows(
                landing.run(),
                "fiscal_qtr_year",
                "delivery_units",
                "accrual_cost_total_usd",
            )
            == expected
        )


@pytest.mark.parametrize("files", [1, 6])
def test_table_is_replayed_exactly_once_in_multiple_batches(spark, tmp_path, files):
    charges_df = make_charges_df(spark, [make_charge(item_nr=i % 4) for i in range(24)])
    charges_df.repartition(files).write.parquet(str(tmp_path / "charges.parquet"))
    job = DeliveryItemStream(spark, str(tmp_path / "output"))

    def run_and_count_batches() -> int:
        query = job.start(
            replay_table(
                spark, str(tmp_path), REPORT_CHARGES, str(tmp_path / "staging")
            )
        )
        query.awaitTermination()
        return sum(progress.numInputRows > 0 for progress in query.recentProgress)

    assert (run_and_count_batches(), run_and_count_batches()) == (3, 0)
    assert (tmp_path / "staging").exists() == (files == 1)
    assert (
        collect_sorted_rows(job.read(), "delivery_units", "accrual_cost_total_usd")
        == [(5, 60)] * 4
    )
    assert all(spark.conf.get(name, None) is None for name in STATE_SETTINGS)


def test_running_stream_ingests_file_with_old_modification_time(spark, tmp_path):
    first_file = write_file(
        tmp_path / "landing" / "1.parquet", CHARGES.schema, [make_charge()]
    )
    late_file = write_file(
        tmp_path / "2.parquet", CHARGES.schema, [make_charge(leg_type="SEG1")]
    )
    one_year_ago = os.path.getmtime(first_file) - 365 * 86_400
    os.utime(late_file, (one_year_ago, one_year_ago))

    job = DeliveryItemStream(spark, str(tmp_path / "output"))
    query = job.start(
        read_folder_stream(spark, str(tmp_path / "landing"), REPORT_CHARGES),
        interval="1 second",
    )
    try:
        query.processAllAvailable()
        os.link(late_file, tmp_path / "landing" / "2.parquet")
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(
        job.read(), "accrual_cost_sg_usd", "accrual_cost_fl_usd"
    ) == [(10, 10)]


def test_read_folder_stream_rejects_files_missing_required_columns(spark, tmp_path):
    write_file(
        tmp_path / "1.parquet",
        CHARGES.only("delivery_id").schema,
        [{"delivery_id": "D1"}],
    )
    with pytest.raises(MissingColumnsError, match="item_nr"):
        read_folder_stream(spark, str(tmp_path), REPORT_CHARGES)


@pytest.mark.parametrize("lost", ["accrual_cost_usd", "direction"])
def test_running_stream_fails_on_new_file_missing_required_column(
    spark, tmp_path, lost
):
    write_file(tmp_path / "landing" / "1.parquet", CHARGES.schema, [make_charge()])
    charges_df = read_folder_stream(spark, str(tmp_path / "landing"), REPORT_CHARGES)
    incomplete_row = {
        name: value for name, value in make_charge().items() if name != lost
    }
    incomplete_table = CHARGES.only(*(name for name in CHARGES.columns if name != lost))
    write_file(
        tmp_path / "landing" / "2.parquet", incomplete_table.schema, [incomplete_row]
    )
    with pytest.raises(
        StreamingQueryException, match=rf"column\(s\): {lost} \(in .*2\.parquet"
    ):
        DeliveryItemStream(spark, str(tmp_path / "output")).start(
            charges_df
        ).awaitTermination()


def test_batch_processing_cost_does_not_grow_with_history(
    spark, tables, tmp_path, as_if_huge
):
    """Corrupt the hierarchy file and the item files from earlier batches to verify that they are not read again."""
    data_dir = tables(**hierarchy(("P1", "PRD_A")))
    landing_dir = tmp_path / "landing"
    job = STREAMS["freight_report"].build(
        spark, data_dir, ReportConfig(), str(tmp_path / "output")
    )
    Path(data_dir, "group_members.parquet").write_bytes(b"unreadable")
    shared_dir = Path(urlparse(get_shared_folder(spark)).path)
    scratch_counts = []
    for batch_id in range(10):
        leg = make_charge(
            delivery_id=f"D{batch_id // 2}", leg_type=("SEG1", "FL")[batch_id % 2]
        )
        write_file(landing_dir / f"{batch_id}.parquet", CHARGES.schema, [leg])
        job.start(
            read_folder_stream(spark, str(landing_dir), REPORT_CHARGES)
        ).awaitTermination()
        scratch_counts.append(len(list(shared_dir.iterdir())))
        items_table = StoredTable(spark, str(tmp_path / "output" / "items"))
        for data_file in items_table.version().parts if batch_id % 2 else ():
            Path(items_table.path(data_file)).write_bytes(b"unreadable")
    assert collect_sorted_rows(
        job.read(), "product_group", "delivery_units", "accrual_cost_total_usd"
    ) == [("PRD_A", 25, 100)]
    assert len(set(scratch_counts)) == 1
