"""Directory operations on any Hadoop-compatible file system."""

from contextlib import closing
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Folder:
    """A local, HDFS or object-store directory, which may not exist yet."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, including the file system scheme."""
        fs, hadoop_path = self._resolve()
        return fs.makeQualified(hadoop_path).toUri().toString()

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        fs, hadoop_path = self._resolve()
        return fs.exists(hadoop_path)

    def names(self) -> list[str]:
        """Return the names of the direct children, or an empty list if the directory is missing."""
        fs, hadoop_path = self._resolve()
        if not fs.exists(hadoop_path):
            return []
        entries = fs.listStatus(hadoop_path)
        if not entries:
            return []
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(entries)
        # Fetch the whole listing as one string to avoid a JVM call per entry.
        listing = self._java("org.apache.commons.lang3.ArrayUtils").toString(paths)[
            1:-1
        ]
        separator = f",{paths[0].getParent().toString()}/"
        return f",{listing}".split(separator)[1:]

    def count(self, pattern: str) -> int:
        """Count the paths under this directory that match a glob pattern."""
        fs, glob_path = (self / pattern)._resolve()
        return len(fs.globStatus(glob_path) or ())

    def size_bytes(self) -> int:
        """Return the total size of all files under this directory."""
        fs, hadoop_path = self._resolve()
        return fs.getContentSummary(hadoop_path).getLength()

    def read_bytes(self) -> bytes:
        """Read the file at this path into memory. Intended for small files."""
        fs, hadoop_path = self._resolve()
        with closing(fs.open(hadoop_path)) as stream:
            return bytes(stream.readAllBytes())

    def write_bytes(self, content: bytes) -> None:
        """Write a small file to this path, which must not already exist."""
        fs, hadoop_path = self._resolve()
        with closing(fs.create(hadoop_path, False)) as stream:
            stream.write(content)

    def rename_to(self, target: "Folder") -> None:
        """Move the directory to ``target``, which must not already exist."""
        fs, hadoop_path = self._resolve()
        if target.exists() or not fs.rename(hadoop_path, target._resolve()[1]):
            raise OSError(f"could not rename {self.path} to {target.path}")

    def remove(self) -> None:
        """Delete the directory recursively. Use only on directories written by this process."""
        fs, hadoop_path = self._resolve()
        fs.delete(hadoop_path, True)

    def remove_at_exit(self) -> None:
        """Delete the directory when the application exits. Use only on directories it wrote."""
        fs, hadoop_path = self._resolve()
        fs.deleteOnExit(hadoop_path)

    def _resolve(self):
        hadoop_path = self._java("org.apache.hadoop.fs.Path")(self.path)
        return (
            hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration()),
            hadoop_path,
        )

    def _java(self, class_name: str):
        return getattr(self.spark._jvm, class_name)
