"""Read and write WARC archives as a table of chunks.

A record consists of the rows that share a ``record_id``, numbered by ``chunk_number``. Tasks stream these rows to and
from gzipped archives, so memory use depends on the chunk size rather than the record size.

Archives may be on any file system that Arrow opens by URI, such as HDFS, S3 or a shared mount.
"""

import io
import re
import uuid
from collections.abc import Iterator
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from haulbook.llm import warc_format
from haulbook.llm.batches import batch_by_size, prepare_workers
from haulbook.llm.warc_format import Chunk, MalformedArchiveError
from haulbook.sources.filesystem import Folder

CHUNK_BYTES = 1 << 20
ARCHIVE_BYTES = 1 << 30
MANIFEST = "manifest"
CHUNK_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "chunk_number": pa.int32(),
        "is_last": pa.bool_(),
        "data": pa.binary(),
        "bytes_so_far": pa.int64(),
        "digest_so_far": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_head": pa.binary(),
    }
)
_BATCH_BYTES = 8 << 20


def split_into_chunks(records: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Split records with ``record_id``, ``head`` (all bytes before the payload) and ``payload`` into chunks to write."""
    last_chunk = F.greatest(
        F.ceil(F.length("payload") / chunk_bytes) - 1, F.lit(0)
    ).cast("int")
    chunk_number = F.col("chunk_number")
    return records.withColumns(
        {
            "last": last_chunk,
            "chunk_number": F.explode(F.sequence(F.lit(0), last_chunk)),
        }
    ).select(
        "record_id",
        chunk_number,
        (chunk_number == F.col("last")).alias("is_last"),
        F.when(chunk_number == 0, F.col("head")).alias("head"),
        F.substring("payload", chunk_number * chunk_bytes + 1, chunk_bytes).alias(
            "data"
        ),
    )


def write_archives(
    chunks: DataFrame,
    output_dir: str,
    archive_bytes: int = ARCHIVE_BYTES,
    compression_level: int = 1,
) -> DataFrame:
    """Stream chunks in the ``split_into_chunks`` format to archives in a new directory, and return the manifest.

    Each task attempt writes its own files, rolling over to a new one after ``archive_bytes``. The manifest is a
    Parquet table of ``path`` and ``records`` in that directory, listing the files of the attempts that Spark
    committed. Unlisted files are orphans from failed attempts.
    """
    prepare_workers(chunks.sparkSession)
    output_dir = Folder(chunks.sparkSession, output_dir).uri()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            tuple(value.as_py() for value in row)
            for batch in batches
            for row in zip(*batch.columns)
        )
        compressed_chunks = warc_format.compress_records(rows, compression_level)
        for first_chunk in compressed_chunks:
            path = f"{output_dir}/{uuid.uuid4().hex}.warc.gz"
            num_records = _write_archive(
                path, chain([first_chunk], compressed_chunks), archive_bytes
            )
            yield pa.record_batch({"path": [path], "records": [num_records]})

    data = F.concat(F.coalesce("head", F.lit(b"")), "data")
    manifest = chunks.select("chunk_number", "is_last", data).mapInArrow(
        write_partition, "path string, records long"
    )
    manifest.write.parquet(f"{output_dir}/{MANIFEST}")
    return chunks.sparkSession.read.schema(manifest.schema).parquet(
        f"{output_dir}/{MANIFEST}"
    )


def read_archives(manifest: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Read the plain or gzipped archives in the ``path`` column into a chunk table, with one task per archive.

    Each chunk includes its record's ``headers`` keyed by lowercase name, and the running size and base32 SHA-1 of the
    payload, so the ``is_last`` chunk describes the whole payload. A corrupt archive fails the job with its path.
    """
    prepare_workers(manifest.sparkSession)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        paths = (path for batch in batches for path in batch["path"].to_pylist())
        chunks = (
            chunk for path in paths for chunk in _read_archive_chunks(path, chunk_bytes)
        )
        for chunk_batch in batch_by_size(
            chunks, lambda chunk: len(chunk.data) + 2048, _BATCH_BYTES
        ):
            yield pa.record_batch(list(map(list, zip(*chunk_batch))), CHUNK_SCHEMA)

    paths = manifest.select("path")
    return paths.repartitionByRange(max(paths.count(), 1), "path").mapInArrow(
        read_partition, from_arrow_schema(CHUNK_SCHEMA)
    )


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a Spark-style path to an Arrow file system and a path within it."""
    uri = quote(re.sub("^s3[an]:", "s3:", path), safe=":/@")
    return FileSystem.from_uri(path if path.startswith("/") else uri)


def _write_archive(
    path: str, compressed_chunks: Iterator[tuple[bytes, bool]], archive_bytes: int
) -> int:
    """Write whole records until the archive reaches ``archive_bytes``, and return the record count."""
    fs, fs_path = _resolve_filesystem(path)
    fs.create_dir(fs_path.rpartition("/")[0])
    num_records = bytes_written = 0
    with fs.open_output_stream(
        fs_path, compression=None, buffer_size=CHUNK_BYTES
    ) as stream:
        for data, ends_record in compressed_chunks:
            bytes_written += stream.write(data)
            num_records += ends_record
            if ends_record and bytes_written >= archive_bytes:
                break
    return num_records


def _read_archive_chunks(path: str, chunk_bytes: int) -> Iterator[Chunk]:
    fs, fs_path = _resolve_filesystem(path)
    with io.BufferedReader(fs.open_input_stream(fs_path), CHUNK_BYTES) as stream:
        try:
            yield from warc_format.read_chunks(stream, chunk_bytes)
        except (MalformedArchiveError, OSError) as error:
            raise MalformedArchiveError(f"{path}: {error}") from error
