import os
from pathlib import Path

import pytest

from haulbook import build_session
from haulbook.maintenance.keyed import RangedTable
from tests.builders import write_tables
from tests.rough_tables import generate_dirty_tables

pytest.register_assert_rewrite("tests.comparisons")

LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.haulbook.join.broadcastBytes": 0,
    "spark.haulbook.join.hotKeyRows": 20,
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            # Thousands of short queries would otherwise fill the JVM's code cache and Spark's job history.
            "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=768m",
            "spark.sql.ui.retainedExecutions": "10",
            "spark.ui.retainedJobs": "50",
            "spark.ui.retainedStages": "50",
            "spark.log.level": "ERROR",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()


@pytest.fixture
def settings(spark):
    """Override session settings for one test and restore them afterwards."""
    original_values = {}

    def apply_overrides(overrides: dict) -> None:
        for key, value in overrides.items():
            original_values.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, str(value))

    yield apply_overrides
    for key, value in original_values.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_huge(settings):
    """Force the large-data code paths: disable broadcast joins and lower the hot-key threshold to 20 rows."""
    settings(LARGE_DATA_SETTINGS)


@pytest.fixture
def as_if_many_keys(settings, monkeypatch):
    """Make any key set exceed the broadcast row limit, while still allowing broadcasts based on byte size."""
    monkeypatch.setattr("haulbook.operators.joins.UNCOUNTED_BYTES", 0)
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.haulbook.join.broadcastRows": 0,
        }
    )


@pytest.fixture
def rewritten(monkeypatch) -> list:
    """Capture the DataFrame written by each ``RangedTable.rewrite`` call during the test."""
    written_dfs = []
    original_rewrite = RangedTable.rewrite

    def spy_rewrite(table, files, rows, notes=None):
        written_dfs.append(rows)
        original_rewrite(table, files, rows, notes)

    monkeypatch.setattr(RangedTable, "rewrite", spy_rewrite)
    return written_dfs


@pytest.fixture
def collected(spark, monkeypatch) -> list:
    """Capture every DataFrame collected during the test. Each ``collect`` costs a pass over its input."""
    collected_dfs, df_class = [], type(spark.range(0))
    original_collect = df_class.collect

    def spy_collect(df):
        collected_dfs.append(df)
        return original_collect(df)

    monkeypatch.setattr(df_class, "collect", spy_collect)
    return collected_dfs


@pytest.fixture(scope="session")
def sample_data() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_sample_data() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def rough_data(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("rough"), **generate_dirty_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def tables(tmp_path_factory):
    """Write the given rows as input tables, leaving the other tables empty, and return their folder."""
    return lambda **rows: write_tables(tmp_path_factory.mktemp("tables"), **rows)
