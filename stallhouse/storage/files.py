"""File operations not covered by the DataFrame API, for any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Wrapper around the Hadoop file system for `location`, using the session's credentials."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._system.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def names(self, folder: str) -> list[str]:
        """Return a folder's sorted entry names, excluding hidden ones (`_` or `.` prefix)."""
        entries = (
            self._system.listStatus(self._path(folder)) if self.exists(folder) else []
        )
        names = (entry.getPath().getName() for entry in entries)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def last_match(self, pattern: str) -> str | None:
        """Return the lexicographically last path matching a glob pattern, or None."""
        matches = self._system.globStatus(self._path(pattern))
        return matches[len(matches) - 1].getPath().toString() if matches else None

    def read(self, path: str) -> bytes:
        """Read a small file fully into memory."""
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def create(self, path: str, text: str) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        target_path = self._path(path)
        temp_path = self._path(target_path.getParent(), f"_draft-{uuid.uuid4().hex}")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._system.exists(target_path) or not self._system.rename(
            temp_path, target_path
        ):
            raise FileExistsError(path)


class TemporaryFolder(HadoopFileSystem):
    """A newly created, uniquely named folder, deleted on context or application exit.

    These are the only folders that are ever deleted.
    """

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, parent)
        self.path = f"{parent}/stallhouse-{uuid.uuid4().hex}"
        self._own = self._path(self.path)
        self._system.mkdirs(self._own)
        self._system.deleteOnExit(self._own)

    def __enter__(self) -> "TemporaryFolder":
        return self

    def __exit__(self, *_: object) -> None:
        self._system.delete(self._own, True)
        self._system.cancelDeleteOnExit(self._own)
