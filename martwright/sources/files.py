"""Basic file operations on any file system accessible to Spark."""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A local, HDFS or object store folder accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._locate("").getFileSystem(spark._jsc.hadoopConfiguration())

    def _locate(self, name: str):
        return self._new_path(f"{self.path}/{name}")

    def create(self) -> None:
        self._fs.mkdirs(self._locate(""))

    def exists(self, name: str = "") -> bool:
        return self._fs.exists(self._locate(name))

    def is_file(self, name: str) -> bool:
        return self._fs.isFile(self._locate(name))

    def qualified_path(self) -> str:
        """Return the absolute path with its URI scheme, for use outside this process."""
        return self._fs.makeQualified(self._locate("")).toString()

    def names(self, subfolder: str = "") -> list[str]:
        """Return the sorted entry names in a subfolder, or an empty list if it does not exist."""
        if not self.exists(subfolder):
            return []
        entries = self._fs.listStatus(self._locate(subfolder))
        return sorted(entry.getPath().getName() for entry in entries)

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry, raising `FileExistsError` if the target exists or the rename fails."""
        if self.exists(new_name) or not self._fs.rename(
            self._locate(name), self._locate(new_name)
        ):
            raise FileExistsError(f"{self.path}/{new_name}")

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._locate(name))
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        self.publish_bytes(name, text.encode())

    def publish_bytes(self, name: str, content: bytes) -> None:
        """Create a file atomically, failing if it already exists."""
        temp_name = f"{name}.{uuid4().hex}.draft"
        stream = self._fs.create(self._locate(temp_name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.rename(temp_name, name)

    @contextmanager
    def temporary_subfolder(self, prefix: str) -> Iterator[str]:
        """Create a uniquely named subfolder and delete only that subfolder on exit."""
        name = f"{prefix}-{uuid4().hex}"
        temp_path = self._locate(name)
        self._fs.mkdirs(temp_path)
        try:
            yield f"{self.path}/{name}"
        finally:
            self._fs.delete(temp_path, True)
