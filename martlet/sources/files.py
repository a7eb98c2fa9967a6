"""File system operations that DataFrame readers and writers do not provide."""

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory on any Hadoop-compatible file system. Names and globs are relative to it."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.root = str(root).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._hadoop_path(self.root).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._own: set[str] = set()

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def uri(self) -> str:
        """Return the directory's absolute, percent-encoded URI."""
        return (
            self._system.makeQualified(self._hadoop_path(self.root))
            .toUri()
            .toASCIIString()
        )

    def new_name(self, prefix: str) -> str:
        """Generate a unique name for a subdirectory that the caller is about to write."""
        name = f"{prefix}-{uuid4().hex}"
        self._own.add(name)
        return name

    def discard(self, name: str) -> None:
        """Recursively delete a path at or under a name from this instance's ``new_name``.

        Raises ``PermissionError`` for any other path.
        """
        segments = name.split("/")
        if segments[0] not in self._own or ".." in segments:
            raise PermissionError(f"{self.path(name)} was not made by this run")
        self._system.delete(self._at(name), True)

    def has(self, name: str) -> bool:
        return self._system.exists(self._at(name))

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of the files and directories that match a glob."""
        matches = self._system.globStatus(self._at(pattern)) or []
        return [status.getPath().getName() for status in matches]

    def size(self, pattern: str) -> int:
        """Return the total size in bytes of the files and directories that match a glob."""
        matches = self._system.globStatus(self._at(pattern)) or []
        return sum(
            self._system.getContentSummary(status.getPath()).getLength()
            for status in matches
        )

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_new(self, name: str, text: str) -> None:
        """Create a file atomically by writing a temporary file and renaming it."""
        temp_name = f"{name}.{uuid4().hex}.draft"
        stream = self._system.create(self._at(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.publish(temp_name, name)

    def publish(self, temp_name: str, name: str) -> None:
        """Rename a fully written file or directory to its final name, failing if that exists."""
        if self.has(name) or not self._system.rename(
            self._at(temp_name), self._at(name)
        ):
            raise FileExistsError(
                f"{self.path(name)} was written by someone else in the meantime"
            )

    def _at(self, name: str):
        return self._hadoop_path(self.path(name))
