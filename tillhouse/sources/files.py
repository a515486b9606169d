"""File system operations that Spark's readers and writers don't provide."""

from pyspark.sql import SparkSession


class SharedFileSystem:
    """A wrapper for the Hadoop file system at `location`, using the session's credentials."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._uri = spark._jvm.java.net.URI
        self._fs = self._path(location).getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self, path: str) -> str:
        """Return the path as a fully qualified URI, which resolves the same in every process."""
        return self._fs.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def last_match(self, pattern: str) -> str | None:
        """Return the lexicographically last path that matches a glob, or None."""
        matches = self._fs.globStatus(self._path(pattern))
        return matches[len(matches) - 1].getPath().toString() if matches else None

    def size(self, folder: str) -> int:
        """Return the total size in bytes of all files under a directory."""
        return self._fs.getContentSummary(self._path(folder)).getLength()

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def starts_with(self, uri: str, prefix: bytes) -> bool:
        """Return whether a file, given by its `_metadata.file_path` URI, starts with `prefix`."""
        stream = self._fs.open(self._path(self._uri(uri)))
        try:
            return bytes(stream.readNBytes(len(prefix))) == prefix
        finally:
            stream.close()

    def create(self, path: str, content: bytes) -> str:
        """Write a new file and return its fully qualified URI. Fails if the file exists."""
        stream = self._fs.create(self._path(path), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        return self.qualified(path)

    def create_text(self, path: str, text: str) -> None:
        self.create(path, text.encode())

    def make_folder(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))

    def rename(self, path: str, new_path: str) -> bool:
        return self._fs.rename(self._path(path), self._path(new_path))
