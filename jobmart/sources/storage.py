"""Manage small metadata files through the same Hadoop file systems that Spark writes with."""

import uuid
from collections.abc import Callable

from pyarrow import fs
from pyspark.sql import SparkSession


def resolve_arrow_file_system(qualified_path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a qualified Hadoop path to an Arrow file system and path, for use in tasks."""
    scheme, _, rest = qualified_path.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    authority, _, relative_path = rest.removeprefix("//").partition("/")
    file_system, root = fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{authority}/"
    )
    return file_system, f"{root.rstrip('/')}/{relative_path}"


class Location:
    """A file or directory on shared storage. ``str()`` returns its fully qualified path."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
        self._files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._files.makeQualified(hadoop_path)
        self._text = self._path.toString()

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self}/{name}")

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or ``[]`` if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )

    def matches(self, pattern: str) -> list[str]:
        """Return the sorted paths that match a glob pattern, relative to this directory."""
        statuses = self._files.globStatus((self / pattern)._path) or []
        return sorted(
            status.getPath().toString().removeprefix(f"{self}/") for status in statuses
        )

    def modified_at(self) -> float:
        """Return the modification time in epoch seconds, according to the file system's clock."""
        return self._files.getFileStatus(self._path).getModificationTime() / 1000

    def modification_times(self) -> dict[str, float]:
        """Map each entry name to its :meth:`modified_at` time, using a single directory listing."""
        statuses = self._files.listStatus(self._path)
        return {
            status.getPath().getName(): status.getModificationTime() / 1000
            for status in statuses
        }

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        stream = self._files.create(self._path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def create_whole(self, text: str) -> None:
        """Create this file atomically by writing a temporary file and renaming it."""
        temp_file = Location(self.spark, f"{self}.{uuid.uuid4().hex}.part")
        temp_file.write_text(text)
        if not self._files.rename(temp_file._path, self._path):
            raise OSError(f"could not create {self}")


class ManagedLocation(Location):
    """A new, uniquely named child path. Only managed locations and their contents can be deleted.

    Pass a new id from :meth:`CommitLog.attempt` as ``attempt_id`` if directories must share a name.
    """

    def __init__(self, parent: Location, prefix: str, attempt_id: str | None = None):
        self.name = f"{prefix}{attempt_id or uuid.uuid4().hex}"
        super().__init__(parent.spark, f"{parent}/{self.name}")
        if attempt_id and self.exists():
            raise FileExistsError(f"{self} was made by another run")

    def remove(self) -> None:
        self._files.delete(self._path, True)

    def remove_children(self, predicate: Callable[[str], bool]) -> None:
        """Recursively delete the entries in this directory whose names match ``predicate``."""
        for status in self._files.listStatus(self._path):
            if predicate(status.getPath().getName()):
                self._files.delete(status.getPath(), True)

    def remove_at_exit(self) -> None:
        """Delete this path when the Spark application exits. The path must already exist."""
        self._files.deleteOnExit(self._path)


class CommitLog:
    """Distinguishes committed writes from aborted ones.

    A writer stores its data in directories named after a new attempt id, then publishes the id as
    an empty marker file. Creating one empty file is atomic on every file system, including object
    stores, so readers that check the markers see either all of a write or none of it.
    """

    def __init__(self, root: Location):
        self.root = root
        self._markers = root / "_published"

    @staticmethod
    def attempt(sequence: int, label: str) -> str:
        """Generate a unique attempt id. Ids sort by ``sequence``."""
        return f"{sequence:010d}-{label}-{uuid.uuid4().hex[:12]}"

    @staticmethod
    def sequence_of(attempt_id: str) -> int:
        return int(attempt_id.partition("-")[0])

    @staticmethod
    def label_of(attempt_id: str) -> str:
        return attempt_id.partition("-")[2].rpartition("-")[0]

    def published(self) -> list[str]:
        """Return the published attempt ids, oldest first."""
        return self._markers.names()

    def publish(self, attempt_id: str) -> None:
        (self._markers / attempt_id).write_text("")
