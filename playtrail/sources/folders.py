"""Directory operations on any file system supported by Spark."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class Folder:
    """A directory accessed through the Hadoop FileSystem API with the session's credentials.

    Entry names are paths relative to this directory. No method deletes or overwrites a file.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_path = self._new_path(str(path))
        self._system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path: str = self._system.makeQualified(hadoop_path).toString().rstrip("/")

    def child(self, name: str) -> str:
        """Return the fully qualified path of an entry."""
        return f"{self.path}/{name}"

    def exists(self, name: str = "") -> bool:
        """Return whether an entry (by default, this directory) exists."""
        return self._system.exists(self._entry(name))

    def make(self, name: str = "") -> None:
        """Create a subdirectory (by default, this directory) if it does not exist."""
        if not self.exists(name):
            self._system.mkdirs(self._entry(name))

    def names(self, subdir: str = "", depth: int = 1) -> list[str]:
        """List entries visible to Spark readers ``depth`` levels below ``subdir``, as paths relative to it."""
        prefix = f"{self.child(subdir).rstrip('/')}/"
        statuses = self._system.globStatus(
            self._new_path(escape_glob(prefix) + "/".join(["[!._]*"] * depth))
        )
        return sorted(
            status.getPath().toString().removeprefix(prefix)
            for status in statuses or ()
        )

    def size(self, name: str) -> int:
        """Return the size of a file in bytes."""
        return self._system.getFileStatus(self._entry(name)).getLen()

    def modified(self, name: str) -> int:
        """Return the modification time of an entry in epoch milliseconds."""
        return self._system.getFileStatus(self._entry(name)).getModificationTime()

    def set_modified(self, name: str, mtime_ms: int) -> None:
        """Set the modification time of an entry in epoch milliseconds."""
        self._system.setTimes(self._entry(name), mtime_ms, -1)

    def read_text(self, name: str) -> str:
        """Read a small file into a string."""
        stream = self._system.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def touch(self, name: str) -> None:
        """Create an empty file, failing if it exists."""
        self._system.create(self._entry(name), False).close()

    def move(self, src: str, dst: str) -> None:
        """Move an entry, failing if the destination exists."""
        self.make(dst.rpartition("/")[0])
        if self.exists(dst) or not self._system.rename(
            self._entry(src), self._entry(dst)
        ):
            raise FileExistsError(f"cannot move {self.child(src)} to {self.child(dst)}")

    def _entry(self, name: str):
        return self._new_path(self.child(name))
