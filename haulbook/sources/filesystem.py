"""Hadoop FileSystem helpers for operations that Spark's readers and writers do not provide."""

from pyspark.sql import SparkSession


class Folder:
    """A directory on local disk, HDFS or an object store, accessed with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._spark = spark
        self._make_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._make_path(location)
        self._fs = self._path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def exists(self) -> bool:
        """Return whether the path exists and is a directory."""
        return (
            self._fs.exists(self._path)
            and self._fs.getFileStatus(self._path).isDirectory()
        )

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def uri(self) -> str:
        """Return the fully qualified URI, which resolves to the same location in every session."""
        return self._fs.makeQualified(self._path).toString()

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._fs.listStatus(self._path)
        )

    def has(self, name: str) -> bool:
        return self._fs.exists(self._make_path(self._path, name))

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._make_path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str, temp_name: str) -> None:
        """Create a text file atomically by writing a temporary file and renaming it."""
        temp_path = self._make_path(self._path, temp_name)
        target_path = self._make_path(self._path, name)
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(
                f"{target_path.toString()} was written by another job"
            )

    def create_for_this_run(self) -> None:
        """Create the directory, which must not already exist, and mark it for deletion on application exit."""
        if self._fs.exists(self._path):
            raise FileExistsError(self._path.toString())
        self._fs.mkdirs(self._path)
        self._fs.deleteOnExit(self._path)

    def remove_if_made_by_this_run(self) -> None:
        """Delete the directory now if it was created by ``create_for_this_run``; otherwise do nothing."""
        if self._fs.cancelDeleteOnExit(self._path):
            self._fs.delete(self._path, True)
