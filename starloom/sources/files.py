"""Directory and small-file operations on Spark's configured file system."""

from uuid import uuid4

from pyspark.sql import SparkSession

# Parquet options that delta-encode IDs and timestamps and apply zstd compression.
COMPACT_PARQUET = {"compression": "zstd", "parquet.writer.version": "v2"}


class Folder:
    """A directory accessed through the Hadoop FileSystem API using Spark's credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._hadoop_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._hadoop_path(path)
        self._fs = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def full_path(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._fs.makeQualified(self._path).toString()

    def names(self) -> list[str]:
        """Return sorted non-hidden entry names, or an empty list if the directory is missing."""
        if not self._fs.exists(self._path):
            return []
        names = (
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def has(self, name: str) -> bool:
        """Return whether the directory contains an entry with the given name."""
        return self._fs.exists(self._hadoop_path(self._path, name))

    def read_text(self, name: str) -> str:
        """Read a file as UTF-8 text."""
        stream = self._fs.open(self._hadoop_path(self._path, name))
        try:
            return getattr(self._jvm, "org.apache.commons.io.IOUtils").toString(
                stream, "UTF-8"
            )
        finally:
            stream.close()

    def create(self, name: str, content: bytes) -> None:
        """Create a file atomically. Raises ``FileExistsError`` if it already exists."""
        temp_path = self._hadoop_path(self._path, f"_{uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.has(name) or not self._fs.rename(
            temp_path, self._hadoop_path(self._path, name)
        ):
            raise FileExistsError(name)

    def remove(self) -> None:
        """Delete the directory recursively. Use only on directories the caller created."""
        self._fs.delete(self._path, True)
