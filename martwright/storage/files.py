"""Small-file access through the Hadoop FileSystem API, so paths resolve as they do for Spark's readers."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on any file system accessible to the session. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._path_class(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified URI of the directory."""
        return self._files.makeQualified(self._path).toString()

    def names(self) -> list[str]:
        """Return the sorted names of the directory's immediate children."""
        if not self._files.exists(self._path):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )

    def has(self, name: str) -> bool:
        return self._files.exists(self._child(name))

    def changed_at(self) -> int | None:
        """Return the modification time in epoch milliseconds, or None if the path is missing or none is reported."""
        modified_at = (
            self._files.exists(self._path)
            and self._files.getFileStatus(self._path).getModificationTime()
        )
        return modified_at or None

    def take_in(self, path: str, name: str) -> None:
        """Atomically move a directory written by the current run into this directory as ``name``."""
        self._files.mkdirs(self._path)
        if not self._files.rename(self._path_class(path), self._child(name)):
            raise OSError(f"{path} could not be moved into {self.uri}.")

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_file(self, name: str, content: bytes) -> bool:
        """Create a file atomically. Return False if the name already exists."""
        if self.has(name):
            return False
        temp_path = self._child(f".draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        return self._files.rename(temp_path, self._child(name))

    def remove_at_exit(self) -> None:
        """Mark the directory for deletion on exit. Use only on directories created by the current run."""
        self._files.deleteOnExit(self._path)

    def remove(self) -> None:
        """Delete the directory recursively. Use only on directories created by the current run."""
        self._files.cancelDeleteOnExit(self._path)
        self._files.delete(self._path, True)

    def _child(self, name: str):
        return self._path_class(self._path, name)
