"""Directory listing and small text file I/O on any Hadoop-compatible file system."""

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


class StoragePath:
    """An HDFS, object store or local path, accessed with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._text = str(path).rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self._text)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> "StoragePath":
        return StoragePath(self._spark, f"{self._text}/{name}")

    @property
    def absolute(self) -> str:
        """The fully qualified path. A catalog would resolve a relative path differently."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._files.exists(self._path)

    def names(self) -> list[str]:
        """Return this directory's sorted entry names, excluding hidden ones as Spark does."""
        if not self.exists():
            return []
        entry_names = (
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )
        return sorted(name for name in entry_names if not name.startswith(("_", ".")))

    def make_folder(self) -> None:
        """Create this directory and its parents if the path does not exist."""
        if not self.exists():
            self._files.mkdirs(self._path)

    def move_to(self, target: "StoragePath") -> None:
        """Move this file or directory to `target`, which must not already exist."""
        if target.exists() or not self._files.rename(self._path, target._path):
            raise OSError(f"cannot move {self} to {target}")

    def read_text(self) -> str:
        """Return the contents of a small UTF-8 file."""
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def replace_text(self, text: str) -> None:
        """Atomically create or overwrite a small UTF-8 file."""
        parent_dir = self._text.rpartition("/")[0]
        temp_path = StoragePath(
            self._spark, f"{parent_dir}/_draft-{uuid.uuid4().hex}"
        )._path
        stream = self._files.create(temp_path)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if not self._files.rename(temp_path, self._path):
            self._rename_over(temp_path)

    def remember(self, default_factory: Callable[[], str]) -> str:
        """Return the file's contents, initialising it from `default_factory` if it is missing."""
        if not self.exists():
            self.replace_text(default_factory())
        return self.read_text()

    def _rename_over(self, temp_path: object) -> None:
        """Rename `temp_path` to this path. Overwriting on HDFS and S3 requires `FileContext`."""
        hadoop = self._spark._jvm.org.apache.hadoop.fs
        options = self._spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        options[0] = hadoop.Options.Rename.OVERWRITE
        context = hadoop.FileContext.getFileContext(
            self._files.getUri(), self._files.getConf()
        )
        context.rename(temp_path, self._path, options)


class TemporaryFolder(StoragePath):
    """A context manager that creates a directory under `parent` and deletes it on exit."""

    def __init__(self, parent: StoragePath, prefix: str = "temporary"):
        super().__init__(parent._spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")

    def __enter__(self) -> "TemporaryFolder":
        self.make_folder()
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._files.delete(self._path, True)
