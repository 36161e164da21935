"""File operations that Spark has no API for, on any Hadoop-compatible file system."""

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop file system. Methods take paths relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def __contains__(self, name: str) -> bool:
        return self._fs.exists(self._resolve(name))

    @property
    def qualified(self) -> str:
        """The fully qualified path, including the file system scheme."""
        return self._fs.makeQualified(self._hadoop_path(self.path)).toString()

    @property
    def uri(self) -> str:
        """The fully qualified path as a percent-encoded URI, for use outside Spark."""
        return (
            self._fs.makeQualified(self._hadoop_path(self.path)).toUri().toASCIIString()
        )

    def names(self, subdir: str = "") -> list[str]:
        """Return the sorted non-hidden entries of `subdir`, or an empty list if it is missing."""
        if subdir not in self:
            return []
        names = (
            status.getPath().getName()
            for status in self._fs.listStatus(self._resolve(subdir))
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def read_text(self, name: str) -> str:
        """Return the contents of a small UTF-8 file."""
        stream = self._fs.open(self._resolve(name))
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small UTF-8 file."""
        temp_name = f"_draft-{uuid4().hex}"
        stream = self._fs.create(self._resolve(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_name, self / name)

    def move(self, name: str, target: str) -> None:
        """Move an entry to `target`, a full path on the same file system that must not exist."""
        if self._fs.exists(self._hadoop_path(target)):
            raise FileExistsError(target)
        self._fs.mkdirs(self._hadoop_path(target).getParent())
        if not self._fs.rename(self._resolve(name), self._hadoop_path(target)):
            raise OSError(f"could not move {self / name} to {target}")

    def _resolve(self, name: str):
        return self._hadoop_path(self / name)


class ScratchFolder(Folder):
    """A new, randomly named temporary directory. Only these directories are ever deleted."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/scratch-{uuid4().hex}")
        self._fs.mkdirs(self._resolve(""))

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._fs.delete(self._resolve(""), True)

    def remove_at_exit(self) -> None:
        """Delete the directory recursively when the application exits."""
        self._fs.deleteOnExit(self._resolve(""))
