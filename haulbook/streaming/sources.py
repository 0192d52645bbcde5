"""Streaming readers for the input tables."""

import math

from pyspark.sql import DataFrame, SparkSession

from haulbook.sources.file_columns import build_sentinel_schema, fail_on_incomplete_file
from haulbook.sources.filesystem import Folder
from haulbook.sources.readers import (
    CATALOG_PREFIX,
    DataLocation,
    resolve_table_location,
    read_location,
)
from haulbook.sources.schemas import Table
from haulbook.sources.sizes import file_count
from haulbook.sources.stored import StoredTable

# Approximate number of batches per replay, so that a failure only reprocesses part of the table.
REPLAY_BATCHES = 3
STAGED_FILES_PER_BATCH = 4
# About 1 TB of typical Parquet files; a larger backlog is split across more batches.
MAX_FILES_PER_BATCH = 10_000
# By default, Spark ignores newly arrived files whose timestamp is more than a week old.
MAX_FILE_AGE = "36500d"


def read_folder_stream(
    spark: SparkSession,
    folder: str,
    table: Table,
    files_per_batch: int = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Stream existing and newly arriving Parquet files from a folder using the table's declared schema.

    A file missing a declared column fails the job: at startup if it already exists, otherwise in its micro-batch.
    """
    landing_folder = Folder(spark, folder)
    if not landing_folder.exists():
        raise NotADirectoryError(
            f"{table.name} can only be followed in a folder, which {folder} is not"
        )
    if any(not name.startswith(("_", ".")) for name in landing_folder.names()):
        read_location(spark, folder, table)
    return _stream(spark, folder, table, files_per_batch)


def replay_table(
    spark: SparkSession,
    data: DataLocation,
    table: Table,
    staging_dir: str,
    num_batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Replay a stored table as several micro-batches to backfill a streaming job.

    A folder with enough files is read in place. Any other source is split into files under ``staging_dir`` once.
    """
    folder = resolve_table_location(data, table)
    staging_table = StoredTable(spark, staging_dir)
    df = read_location(spark, folder, table)
    is_folder = not folder.startswith(CATALOG_PREFIX) and Folder(spark, folder).exists()
    if not staging_table.writes() and not (is_folder and file_count(df) >= num_batches):
        staging_table.replace(
            df,
            maxRecordsPerFile=math.ceil(
                df.count() / (num_batches * STAGED_FILES_PER_BATCH)
            ),
        )
    if staging_table.writes():
        df = staging_table.read()
        folder = staging_table.path(*staging_table.version().parts)
    return _stream(
        spark,
        folder,
        table,
        min(math.ceil(file_count(df) / num_batches), MAX_FILES_PER_BATCH),
    )


def _stream(
    spark: SparkSession, folder: str, table: Table, files_per_batch: int
) -> DataFrame:
    reader = spark.readStream.schema(build_sentinel_schema(table.fields))
    df = reader.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=MAX_FILE_AGE
    ).parquet(folder)
    return fail_on_incomplete_file(df, table)
