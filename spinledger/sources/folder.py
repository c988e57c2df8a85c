"""Read and write small control files on any Hadoop file system (`file:`, `hdfs:`, `s3a:`, ...)."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory of immutable, write-once files."""

    def __init__(self, spark: SparkSession, uri: str):
        self._path_type = spark._jvm.org.apache.hadoop.fs.Path
        self._root = self._path_type(uri)
        self._files = self._root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def qualified_path(self) -> str:
        """Return the absolute path with its scheme, in the form Spark uses for file paths."""
        return self._files.makeQualified(self._root).toString()

    def names(self) -> list[str]:
        """Return the entry names, or an empty list if the directory does not exist."""
        if not self._files.exists(self._root):
            return []
        return [
            status.getPath().getName() for status in self._files.listStatus(self._root)
        ]

    def has(self, name: str) -> bool:
        """Return whether `name` exists in the directory."""
        return self._files.exists(self._path_type(self._root, name))

    def read(self, name: str) -> bytes:
        """Read the contents of a file."""
        stream = self._files.open(self._path_type(self._root, name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def create(self, name: str, content: bytes) -> str:
        """Create a file atomically and return its path."""
        temp_path = self._path_type(self._root, f"_draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        target_path = self._path_type(self._root, name)
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(target_path.toString())
        return target_path.toString()
