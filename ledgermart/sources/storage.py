"""Path utilities backed by the Hadoop FileSystem API."""

from __future__ import annotations

from functools import cached_property

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession


class StoragePath:
    """A file or folder on any file system that Spark supports: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._text = path.rstrip("/")

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> StoragePath:
        child = StoragePath(self._spark, f"{self._text}/{name}")
        child._files = self._files
        return child

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._files.exists(self._path)

    def names(self) -> list[str]:
        """Return the entry names in this folder, or an empty list if it does not exist."""
        entries = self._files.listStatus(self._path) if self.exists() else []
        return [entry.getPath().getName() for entry in entries]

    def make_folder(self) -> None:
        """Create this folder and its parents if they do not exist."""
        self._files.mkdirs(self._path)

    def touch(self) -> None:
        """Create an empty file if it does not exist."""
        self._files.createNewFile(self._path)

    def add_file(self, name: str, content: bytes) -> None:
        """Atomically create a small file in this folder so that Spark never reads partial data."""
        temp_path, target = self / f"_{name}", self / name
        stream = self._files.create(temp_path._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if not self._files.rename(temp_path._path, target._path):
            raise OSError(f"could not create {target}")

    def move_to(self, target: StoragePath) -> None:
        """Rename this path in a single operation, overwriting any existing file at `target`."""
        rename_enum = self._hadoop("Options$Rename")
        options = self._spark.sparkContext._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        context = self._hadoop("FileContext").getFileContext(
            self._files.getUri(), self._settings
        )
        context.rename(self._path, target._path, options)

    def copy_to(self, target: StoragePath) -> None:
        """Copy this file to a new path, which may be on another file system.

        Local copies omit the checksum file, which would make reads fail after a manual edit.
        """
        is_local = target._files.getUri().getScheme() == "file"
        target_fs = target._files.getRawFileSystem() if is_local else target._files
        self._hadoop("FileUtil").copy(
            self._files,
            self._path,
            target_fs,
            target._path,
            False,
            False,
            self._settings,
        )

    @cached_property
    def _path(self) -> JavaObject:
        return self._hadoop("Path")(self._text)

    @cached_property
    def _files(self) -> JavaObject:
        return self._path.getFileSystem(self._settings)

    @property
    def _settings(self) -> JavaObject:
        return self._spark.sparkContext._jsc.hadoopConfiguration()

    def _hadoop(self, class_name: str) -> JavaClass:
        return getattr(self._spark._jvm, f"org.apache.hadoop.fs.{class_name}")


class OwnedPaths:
    """Tracks the paths created by a run, which are the only ones it may delete."""

    def __init__(self) -> None:
        self._made: set[str] = set()

    def claim(self, path: StoragePath) -> StoragePath:
        """Register `path` as owned by this run before it is created."""
        if path.exists():
            raise FileExistsError(
                f"{path} exists; is another application writing this table?"
            )
        self._made.add(str(path))
        return path

    def release(self, path: StoragePath) -> None:
        """Delete `path` only if this run created it."""
        if str(path) in self._made:
            self._made.remove(str(path))
            path._files.delete(path._path, True)
