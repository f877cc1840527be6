"""Hadoop FileSystem operations that Spark's readers and writers lack. None of them deletes data."""

from contextlib import closing
from functools import lru_cache

from pyspark import SparkContext
from pyspark.sql import SparkSession


class Location:
    """A file or directory on any file system accessible with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    def __repr__(self) -> str:
        return f"Location({self.path!r})"

    def qualified(self) -> str:
        """Return the fully qualified path, which resolves identically in any process."""
        filesystem, path = self._resolve()
        return filesystem.makeQualified(path).toString()

    def exists(self) -> bool:
        """Return whether the path exists."""
        filesystem, path = self._resolve()
        return filesystem.exists(path)

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it is missing."""
        filesystem, path = self._resolve()
        if not filesystem.exists(path):
            return []
        return sorted(
            status.getPath().getName() for status in filesystem.listStatus(path)
        )

    def partitions(self, column: str) -> dict[str, "Location"]:
        """Return the `<column>=<value>` partition directories, keyed by value."""
        prefix = f"{column}="
        return {
            n.removeprefix(prefix): self / n
            for n in self.names()
            if n.startswith(prefix)
        }

    def make_folder(self) -> None:
        """Create this directory and any missing parents."""
        filesystem, path = self._resolve()
        filesystem.mkdirs(path)

    def rename_to(self, target: "Location") -> None:
        """Rename this file or directory to `target`, which must not exist."""
        filesystem, path = self._resolve()
        if target.exists() or not filesystem.rename(path, target._resolve()[1]):
            raise OSError(f"Could not rename {self.path} to {target.path}")

    def write_text(self, text: str = "") -> None:
        """Write a small text file. Fails if the file already exists."""
        filesystem, path = self._resolve()
        with closing(filesystem.create(path, False)) as stream:
            stream.write(text.encode())

    def read_text(self) -> str:
        """Return the contents of a small text file."""
        filesystem, path = self._resolve()
        with closing(filesystem.open(path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def _resolve(self):
        path_class, hadoop_conf = _get_hadoop_handles(self.spark.sparkContext)
        path = path_class(self.path)
        return path.getFileSystem(hadoop_conf), path


@lru_cache(maxsize=1)
def _get_hadoop_handles(context: SparkContext) -> tuple:
    return (
        getattr(context._jvm, "org.apache.hadoop.fs.Path"),
        context._jsc.hadoopConfiguration(),
    )
