"""File operations not covered by Spark's readers and writers, for any Hadoop-compatible file system."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property
from typing import Self
from uuid import uuid4

from pyspark.sql import SparkSession

# Spark creates this file in the output directory once the whole write has succeeded.
SUCCESS_MARKER = "_SUCCESS"
# Write options that suppress the marker, so the caller decides when to commit the output with ``mark_complete``.
NO_SUCCESS_MARKER_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"
}


@dataclass(frozen=True)
class Location:
    """A file or directory identified by a path or URI."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Self:
        return type(self)(self.spark, f"{self.path.rstrip('/')}/{name}")

    @cached_property
    def _hadoop_path(self):
        return self._java_class("org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _java_class(self, name: str):
        return getattr(self.spark._jvm, name)

    def _statuses(self, pattern: str) -> Sequence:
        """Return the matching ``FileStatus`` objects sorted by name. They are fetched lazily from the JVM."""
        return self._file_system.globStatus((self / pattern)._hadoop_path) or []

    def newest_first(self, label: str) -> Iterator[Self]:
        """Iterate over the ``label=<number>`` entries from ``next_child`` in descending order."""
        return (
            self / status.getPath().getName()
            for status in reversed(self._statuses(f"{label}=*"))
        )

    @property
    def name(self) -> str:
        return self.path.rstrip("/").rpartition("/")[2]

    @property
    def number(self) -> int:
        """The sequence number parsed from a ``label=<number>`` name."""
        return int(self.name.partition("=")[2])

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the file system scheme."""
        return self._file_system.makeQualified(self._hadoop_path).toString()

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._file_system.getContentSummary(self._hadoop_path).getLength()

    def children(self, pattern: str = "*", holding: str | None = None) -> list[Self]:
        """List entries matching ``pattern`` in name order; with ``holding``, only directories containing that file."""
        glob, depth = (f"{pattern}/{holding}", 2) if holding else (pattern, 1)
        names = (
            status.getPath().toString().split("/")[-depth]
            for status in self._statuses(glob)
        )
        return [self / name for name in sorted(names)]

    def next_child(self, label: str) -> Self:
        """Return the next ``label=<number>`` location. Sequence numbers of incomplete writes are never reused."""
        latest = next(self.newest_first(label), None)
        return self / f"{label}={latest.number + 1 if latest else 1:09d}"

    def last_complete_child(self, label: str) -> Self | None:
        """Return the latest ``label=<number>`` directory that has a success marker, if any."""
        return next(
            (
                child
                for child in self.newest_first(label)
                if (child / SUCCESS_MARKER).exists()
            ),
            None,
        )

    def modification_times(self) -> dict[str, float]:
        """Return each entry's modification time in epoch seconds, according to the storage system's clock."""
        return {
            status.getPath().getName(): status.getModificationTime() / 1000
            for status in self._statuses("*")
        }

    def write_text(self, text: str = "") -> None:
        stream = self._file_system.create(self._hadoop_path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def mark_complete(self) -> None:
        """Ensure this directory has a success marker, even if the cluster disables Spark's own markers."""
        marker = self / SUCCESS_MARKER
        if not marker.exists():
            marker.write_text()

    def read_text(self) -> str:
        stream = self._file_system.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def move_to(self, target: Self) -> None:
        self._file_system.mkdirs(target._hadoop_path.getParent())
        if not self._file_system.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"could not move {self.path} to {target.path}")

    def copy_over(self, target: Self) -> None:
        """Atomically overwrite ``target`` with a copy of this file, so readers never see a partial write."""
        hadoop_conf = self.spark._jsc.hadoopConfiguration()
        fs = self._file_system
        path_class = self._java_class("org.apache.hadoop.fs.Path")
        temp_path = path_class(target._hadoop_path.getParent(), f"_{uuid4().hex}")
        self._java_class("org.apache.hadoop.fs.FileUtil").copy(
            fs, self._hadoop_path, fs, temp_path, False, hadoop_conf
        )
        option_class = self._java_class("org.apache.hadoop.fs.Options$Rename")
        options = self.spark.sparkContext._gateway.new_array(option_class, 1)
        options[0] = option_class.OVERWRITE
        context = self._java_class("org.apache.hadoop.fs.FileContext").getFileContext(
            fs.getUri(), hadoop_conf
        )
        context.rename(temp_path, target._hadoop_path, options)

    def new_scratch_folder(self, prefix: str) -> Self:
        """Create a uniquely named subdirectory that is deleted when the Spark application exits."""
        scratch_dir = self / f"{prefix}-{uuid4().hex}"
        self._file_system.mkdirs(scratch_dir._hadoop_path)
        self._file_system.deleteOnExit(scratch_dir._hadoop_path)
        return scratch_dir

    @contextmanager
    def temporary_folder(self, prefix: str) -> Iterator[Self]:
        """Create a uniquely named subdirectory and delete it when the context exits."""
        temp_dir = self.new_scratch_folder(prefix)
        try:
            yield temp_dir
        finally:
            self._file_system.delete(temp_dir._hadoop_path, True)
            self._file_system.cancelDeleteOnExit(temp_dir._hadoop_path)

    @contextmanager
    def temporary_file(self) -> Iterator[Self]:
        """Create a uniquely named empty file in this directory and delete it when the context exits."""
        temp_file = self / uuid4().hex
        temp_file.write_text()
        try:
            yield temp_file
        finally:
            self._file_system.delete(temp_file._hadoop_path, False)
