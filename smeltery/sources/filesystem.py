"""File operations that DataFrame readers and writers do not provide.

They use the session's Hadoop configuration, so they access the same storage with the same
credentials as Spark itself.
"""

import uuid

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop FileSystem for `location`."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(location).getFileSystem(spark._jsc.hadoopConfiguration())

    def absolute(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._fs.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists at `path`."""
        return self._fs.exists(self._path(path))

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files in a folder."""
        return self._fs.getContentSummary(self._path(path)).getLength()

    def make_folder(self, path: str) -> None:
        """Create the folder and any missing parents."""
        self._fs.mkdirs(self._path(path))

    def matches(self, pattern: str) -> list[str]:
        """Return the paths matching a glob pattern, sorted by name."""
        return [status.getPath().toString() for status in self._glob(pattern)]

    def last_match(self, pattern: str) -> str | None:
        """Return the last matching path, or None, without fetching the others from the JVM."""
        statuses = self._glob(pattern)
        return statuses[len(statuses) - 1].getPath().toString() if statuses else None

    def read_text(self, path: str) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a small UTF-8 file using `create_file`."""
        self.create_file(path, text.encode())

    def create_file(self, path: str, contents: bytes) -> None:
        """Create a small file atomically. Raises `FileExistsError` if the path already exists."""
        folder, _, name = path.rpartition("/")
        temp_path = self._path(f"{folder}/_{name}.{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(contents)
        finally:
            stream.close()
        if self.exists(path) or not self._fs.rename(temp_path, self._path(path)):
            raise FileExistsError(path)

    def _glob(self, pattern: str):
        return self._fs.globStatus(self._path(pattern)) or []


class TemporaryFolder:
    """A uniquely named temporary folder, deleted on application exit unless removed earlier.

    As a context manager, it returns its path and is deleted when the block exits.
    """

    def __init__(self, fs: FileSystem, parent: str, prefix: str):
        self.path = f"{parent}/{prefix}{uuid.uuid4().hex}"
        self._fs, self._own_folder = fs._fs, fs._path(self.path)
        self._fs.mkdirs(self._own_folder)
        self._fs.deleteOnExit(self._own_folder)

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._fs.delete(self._own_folder, True)
        self._fs.cancelDeleteOnExit(self._own_folder)

    def __enter__(self) -> str:
        return self.path

    def __exit__(self, *exc_info: object) -> None:
        self.remove()
