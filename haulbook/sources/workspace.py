"""Scratch space on shared storage that is accessible to all executors and survives executor loss."""

import tempfile
import uuid
from typing import Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from haulbook.sources.filesystem import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def is_local_mode(spark: SparkSession) -> bool:
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the shared checkpoint folder. Falls back to the system temp directory only in local mode."""
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if is_local_mode(spark):
        return f"file://{tempfile.gettempdir()}"
    raise RuntimeError(
        f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
    )


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty subfolder of the shared folder and return its path. It is deleted on application exit."""
    location = f"{get_shared_folder(spark)}/haulbook-{purpose}-{uuid.uuid4().hex}"
    Folder(spark, location).create_for_this_run()
    return location


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to scratch space and read it back, which truncates its lineage and provides size statistics."""
    return _write_and_reopen(
        df, f"{create_scratch_folder(df.sparkSession, purpose)}/rows"
    )


class Scratch:
    """Context manager that stores intermediate tables in a new scratch folder and deletes it on exit."""

    def __init__(self, spark: SparkSession, purpose: str) -> None:
        self._spark = spark
        self._purpose = purpose

    def __enter__(self) -> Self:
        self._location = create_scratch_folder(self._spark, self._purpose)
        return self

    def __exit__(self, *exc_info: object) -> None:
        Folder(self._spark, self._location).remove_if_made_by_this_run()

    def store(self, df: DataFrame) -> DataFrame:
        """Like ``materialize``, but the result is only valid inside the ``with`` block."""
        return _write_and_reopen(df, f"{self._location}/{uuid.uuid4().hex}")

    def store_observed(
        self, df: DataFrame, *aggregates: Column
    ) -> tuple[DataFrame, tuple]:
        """Like ``store``, but also return the values of small aggregates observed during the write."""
        observation = Observation()
        stored_df = self.store(df.observe(observation, *aggregates))
        return stored_df, tuple(observation.get.values())


def _write_and_reopen(df: DataFrame, location: str) -> DataFrame:
    """Write ``df`` and read it back. Shuffle files are cleaned up immediately, as recovery starts from the output."""
    spark = df.sparkSession
    original_value = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        df.write.parquet(location)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, original_value)
    return spark.read.schema(df.schema).parquet(location)
