"""Path utilities for the cluster's file system, built on Spark's Hadoop FileSystem client."""

from uuid import uuid4

from pyspark.sql import SparkSession


class Location:
    """A file or directory; pass ``str(location)`` to Spark readers and writers."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._text = str(path).rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self._text)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> "Location":
        return Location(self._spark, f"{self._text}/{name}")

    def absolute(self) -> str:
        """Return the fully qualified URI, which is independent of the working directory."""
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def size(self) -> int:
        return self._system.getFileStatus(self._path).getLen()

    def set_modified(self, seconds_since_epoch: float) -> None:
        self._system.setTimes(self._path, int(1000 * seconds_since_epoch), -1)

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted names of the directory entries that match a glob pattern."""
        entries = self._system.globStatus((self / pattern)._path) or []
        return sorted(entry.getPath().getName() for entry in entries)

    def find(self, pattern: str) -> list[str]:
        """Recursively list the relative paths of entries whose names match a glob pattern."""
        paths, glob_prefix, root = [], "", self.absolute()
        while len(self._system.globStatus((self / f"{glob_prefix}*")._path) or []):
            entries = (
                self._system.globStatus((self / f"{glob_prefix}{pattern}")._path) or []
            )
            paths += [
                entry.getPath().toString().removeprefix(f"{root}/") for entry in entries
            ]
            glob_prefix += "*/"
        return sorted(paths)

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        stream = self._system.create(self._path, True)
        try:
            stream.write(content)
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create a text file in this directory; fail if it already exists."""
        temp_file = self / f"_draft-{uuid4().hex}"
        temp_file.write_text(text)
        temp_file.move_to(self / name)

    def move_to(self, target: "Location") -> None:
        """Rename this path to ``target``; fail if ``target`` already exists."""
        if target.exists():
            raise FileExistsError(str(target))
        if not self._system.rename(self._path, target._path):
            raise OSError(f"could not move {self} to {target}")


class TemporaryFolder:
    """A temporary directory under ``parent``, deleted by ``remove`` or on application exit."""

    def __init__(self, parent: Location, prefix: str):
        self._folder = parent / f"{prefix}-{uuid4().hex}"
        self._folder.make_folder()
        self._folder._system.deleteOnExit(self._folder._path)

    def __str__(self) -> str:
        return str(self._folder)

    def keep_as(self, target: Location) -> None:
        """Move the directory to ``target`` and cancel delete-on-exit; ``remove`` still works."""
        self._folder.move_to(target)
        self._folder._system.cancelDeleteOnExit(self._folder._path)
        self._folder = target

    def remove(self) -> None:
        self._folder._system.delete(self._folder._path, True)
        self._folder._system.cancelDeleteOnExit(self._folder._path)
