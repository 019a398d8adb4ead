"""File system operations that the DataFrame API lacks, for any Hadoop-compatible storage."""

from contextlib import closing
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory on the local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_path = self._new_path(path)
        self._store = hadoop_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._location = self._store.makeQualified(hadoop_path)
        self.path: str = self._location.toString()

    def create(self) -> "Folder":
        """Create the directory and its parents if they don't exist."""
        self._store.mkdirs(self._location)
        return self

    def exists(self) -> bool:
        """Return whether a directory or file exists at the path."""
        return self._store.exists(self._location)

    def touch(self, name: str) -> None:
        """Create an empty file. `name` may be absolute or relative to the directory."""
        self._store.create(self._new_path(self._location, name)).close()

    def write(self, name: str, content: bytes) -> str:
        """Write a small file to the directory and return its full path."""
        file_path = self._new_path(self._location, name)
        with closing(self._store.create(file_path)) as stream:
            stream.write(content)
        return file_path.toString()

    def find(self, pattern: str) -> list[str]:
        """Return the sorted paths under the directory that match a glob pattern."""
        matches = self._store.globStatus(self._new_path(self._location, pattern)) or []
        return sorted(match.getPath().toString() for match in matches)

    def marked(self, pattern: str, marker: str) -> list[str]:
        """Return the sorted directories that match a glob pattern and contain a file named `marker`."""
        return [
            path.removesuffix(f"/{marker}") for path in self.find(f"{pattern}/{marker}")
        ]

    def stamp(self) -> tuple[int, int]:
        """Return the size and modification time of the file at the path."""
        status = self._store.getFileStatus(self._location)
        return status.getLen(), status.getModificationTime()

    def size(self) -> int:
        """Return the total size of the directory's files in bytes."""
        return self._store.getContentSummary(self._location).getLength()


class ManagedDirectory(Folder):
    """A new, randomly named directory. This is the only kind of directory that the library ever deletes."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = f"{prefix}_{uuid4().hex[:16]}"
        super().__init__(spark, f"{parent}/{self.name}")

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._store.cancelDeleteOnExit(self._location)
        self._store.delete(self._location, True)

    def remove_at_exit(self) -> None:
        """Mark the directory for deletion on application exit. It must already exist."""
        self._store.deleteOnExit(self._location)
