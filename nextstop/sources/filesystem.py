"""Folder and marker-file operations on any file system accessible to the Spark session."""

from __future__ import annotations

import uuid
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession

# Maps Hadoop URI schemes to their Arrow equivalents where they differ.
ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def arrow_file_system(uri: str) -> tuple[FileSystem, str]:
    """Resolve a `Location.uri` with Arrow, for use in tasks where no session is available."""
    scheme, rest = uri.split(":", 1)
    return FileSystem.from_uri(
        f"{ARROW_SCHEMES.get(scheme, scheme)}:{quote(rest, safe='/:@%')}"
    )


class Location:
    """A file or folder, resolved with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified, percent-encoded URI, including the scheme."""
        return self._fs.makeQualified(self._path).toUri().toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def arrow_reaches(self) -> bool:
        """Return whether tasks can access this folder through `arrow_file_system`."""
        try:
            fs, path = arrow_file_system(self.uri)
            return fs.get_file_info(path).type == FileType.Directory
        except (OSError, pa.ArrowException):
            return False

    def names(self) -> list[str]:
        """Return the sorted names of this folder's entries, or `[]` if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._fs.listStatus(self._path)
        )

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def rename(self, target: Location) -> None:
        """Move to `target`, which must not exist yet."""
        if target.exists():
            raise FileExistsError(target.path)
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"cannot rename {self.path} to {target.path}")

    def publish_as(self, target: Location) -> None:
        """Move this file to `target`, overwriting any existing file."""
        jvm = self.spark._jvm
        rename_enum = getattr(jvm, "org.apache.hadoop.fs.Options$Rename")
        options = self.spark.sparkContext._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        self._fs.mkdirs(target._path.getParent())
        jvm.org.apache.hadoop.fs.FileUtil.rename(
            self._fs, self._path, target._path, options
        )

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Atomically create a small text file; fail if it already exists."""
        temp_file = Location(self.spark, f"{self.path}.{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_file._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.rename(self)


class _ManagedPath(Location):
    """A folder created and owned by this object. The library deletes only managed folders."""

    def remove(self) -> None:
        self._fs.delete(self._path, True)
        self._fs.cancelDeleteOnExit(self._path)


class ManagedFolder(_ManagedPath):
    """A managed folder with a unique, randomly generated name."""

    def __init__(self, parent: Location, prefix: str) -> None:
        self.name = f"{prefix}-{uuid.uuid4().hex[:16]}"
        super().__init__(parent.spark, f"{parent.path}/{self.name}")

    def remove_on_exit(self) -> None:
        self.make_folder()
        self._fs.deleteOnExit(self._path)


class ManagedCheckpoint(_ManagedPath):
    """The folder of a new DataFrame checkpoint; `rows` is the checkpointed DataFrame."""

    def __init__(self, rows: DataFrame) -> None:
        self.rows = rows.checkpoint()
        checkpoint_path = (
            self.rows._jdf.queryExecution().logical().rdd().getCheckpointFile().get()
        )
        super().__init__(rows.sparkSession, checkpoint_path)


class ManagedRddCheckpoint(_ManagedPath):
    """The folder of a new RDD checkpoint. No job may have computed `rdd` beforehand."""

    def __init__(self, spark: SparkSession, rdd: RDD) -> None:
        if rdd.isCheckpointed():
            raise ValueError("these records already have a checkpoint")
        rdd.checkpoint()
        rdd._jrdd.count()
        super().__init__(spark, rdd.getCheckpointFile())
