"""Versioned Parquet tables with atomic commits.

A write never modifies existing files. It creates a new folder under ``_data``, then commits a small manifest
under ``_versions`` listing the parts (folders or files) that now make up the table. A job that fails midway
therefore leaves the previous version intact, and a job can safely read the table it is overwriting.

This module never deletes data: ``StoredTable.superseded`` lists the paths a retention job can remove. Concurrent
writers are not supported.
"""

import json
import re
import uuid
from collections.abc import Iterable, Mapping
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from haulbook.sources.filesystem import Folder


def _version_file(version_number: int) -> str:
    return f"{version_number:010d}.json"


@dataclass(frozen=True)
class TableVersion:
    """The manifest of one table version: its schema, its parts with their metadata, and commit metadata."""

    number: int
    schema: dict
    parts: dict[str, object]
    notes: dict


class StoredTable:
    """A versioned Parquet table stored at ``location``."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.location = location.rstrip("/")
        self._data = f"{self.location}/_data"
        self._versions = Folder(spark, f"{self.location}/_versions")
        matches = (
            re.fullmatch(r"([0-9]+)\.json", name) for name in self._versions.names()
        )
        self._writes = max((int(match[1]) for match in matches if match), default=0)

    def writes(self) -> int:
        """Return the number of commits, which is also the latest version number."""
        while self._versions.has(_version_file(self._writes + 1)):
            self._writes += 1
        return self._writes

    def version(self, version_number: int | None = None) -> TableVersion:
        """Load the given version, defaulting to the latest."""
        if not self.writes():
            raise FileNotFoundError(f"no table is stored at {self.location}")
        return TableVersion(
            **json.loads(
                self._versions.read_text(_version_file(version_number or self._writes))
            )
        )

    def path(self, part: str) -> str:
        return f"{self._data}/{part}"

    def read(self, parts: Iterable[str] | None = None) -> DataFrame:
        """Read the latest version of the table, or only the given parts."""
        latest = self.version()
        schema = StructType.fromJson(latest.schema)
        paths = [self.path(part) for part in (latest.parts if parts is None else parts)]
        return (
            self.spark.read.schema(schema)
            .option("basePath", self._data)
            .parquet(*paths)
            .select(schema.names)
        )

    def replace(self, rows: DataFrame, **options: object) -> None:
        """Atomically overwrite the table with ``rows``, passing ``options`` to Spark's Parquet writer."""
        self._commit(rows.schema, {self._write(rows.write.options(**options)): None})

    def superseded(self) -> list[str]:
        """List the folders and files not referenced by the latest version, including orphans from failed writes."""
        active_parts = self.version().parts
        partially_active = {
            part.partition("/")[0] for part in active_parts if "/" in part
        }
        parts = []
        for folder in Folder(self.spark, self._data).names():
            parts += self._entries(folder) if folder in partially_active else [folder]
        return [self.path(part) for part in parts if part not in active_parts]

    def _write(self, writer: DataFrameWriter) -> str:
        folder = f"write_id=w{uuid.uuid4().hex}"
        writer.parquet(self.path(folder))
        return folder

    def _entries(self, folder: str) -> list[str]:
        names = Folder(self.spark, self.path(folder)).names()
        return [f"{folder}/{name}" for name in names if not name.startswith(("_", "."))]

    def _commit(
        self,
        schema: StructType,
        parts: Mapping[str, object],
        notes: Mapping | None = None,
    ) -> None:
        version = TableVersion(
            self.writes() + 1, schema.jsonValue(), dict(parts), dict(notes or {})
        )
        self._versions.create_text(
            _version_file(version.number),
            json.dumps(asdict(version)),
            f"draft-{uuid.uuid4()}",
        )
