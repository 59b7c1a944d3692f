"""Publish files and folders on any Hadoop file system.

Output is written to a hidden staging folder and renamed once complete, so where renames are atomic, readers never see
partial output. Whole datasets are committed without a rename: see `versions`. Only data written by this application is
ever deleted.
"""

import json
import logging
import posixpath
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession

logger = logging.getLogger(__name__)


class Folder:
    """A folder at any path or URI that Spark can read. It does not need to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._path_class = self._hadoop("fs.Path")
        self._settings = spark.sparkContext._jsc.hadoopConfiguration()
        fs = self._path_class(self.path).getFileSystem(self._settings)
        self._is_local = fs.getUri().getScheme() == "file"
        # The local file system's checksum sidecar files cannot be renamed atomically with their data files.
        is_checksum_fs = self._hadoop(
            "fs.ChecksumFileSystem"
        )._java_lang_class.isInstance(fs)
        self._system = fs.getRawFileSystem() if is_checksum_fs else fs

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def __contains__(self, name: str) -> bool:
        return self._system.exists(self._path_class(self / name))

    def _hadoop(self, class_name: str):
        return getattr(self.spark._jvm, f"org.apache.hadoop.{class_name}")

    def _java_array(self, element_class, elements: Sequence):
        array = self.spark.sparkContext._gateway.new_array(element_class, len(elements))
        for index, element in enumerate(elements):
            array[index] = element
        return array

    def exists(self) -> bool:
        """Return whether the folder exists."""
        return self._system.exists(self._path_class(self.path))

    def create(self) -> None:
        """Create the folder and any missing parents."""
        self._system.mkdirs(self._path_class(self.path))

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted names in this folder that match a glob, excluding those Spark treats as hidden."""
        if not self.exists():
            return []
        statuses = self._system.listStatus(
            self._path_class(self.path), self._hadoop("fs.GlobFilter")(pattern)
        )
        # Join the paths into one string in the JVM to fetch them all in a single Py4J call.
        paths = self.spark._jvm.scala.Predef.genericWrapArray(
            self._hadoop("fs.FileUtil").stat2Paths(statuses)
        )
        names = map(posixpath.basename, paths.mkString("\0").split("\0"))
        return sorted(
            name for name in names if name and not name.startswith(("_", "."))
        )

    def numbers(self, partition_key: str) -> list[int]:
        """Return the sorted numbers of the subfolders named ``<partition_key>=<number>``."""
        return sorted(
            int(name.partition("=")[2]) for name in self.names(f"{partition_key}=*")
        )

    def state(self) -> dict:
        """Return the qualified path, file count, size and latest modification time of this folder, file or glob."""
        statuses = self._system.globStatus(self._path_class(self.path)) or []
        summaries = [
            self._system.getContentSummary(status.getPath()) for status in statuses
        ]
        return {
            "path": self._system.makeQualified(self._path_class(self.path)).toString(),
            "files": sum(summary.getFileCount() for summary in summaries),
            "bytes": sum(summary.getLength() for summary in summaries),
            "changed_at": max(
                (status.getModificationTime() for status in statuses), default=None
            ),
        }

    def write_file(self, name: str, content: bytes) -> str:
        """Write a small file and return its path."""
        with closing(
            self._system.create(self._path_class(self / name), True)
        ) as stream:
            stream.write(content)
        return self / name

    def write_note(self, name: str, metadata: Mapping) -> None:
        """Write a small JSON metadata file."""
        self.write_file(name, json.dumps(metadata).encode())

    def read_note(self, name: str) -> dict | None:
        """Read metadata written by `write_note`, or return None if the file is missing or incomplete."""
        if name not in self:
            return None
        with closing(self._system.open(self._path_class(self / name))) as stream:
            try:
                return json.loads(stream.readAllBytes())
            except json.JSONDecodeError:
                return None

    @contextmanager
    def attempt(self, name: str) -> Iterator[str]:
        """Yield the path of a new subfolder, deleting it if the block raises."""
        if name in self:
            raise FileExistsError(self / name)
        self._system.mkdirs(self._path_class(self / name))
        try:
            yield self / name
        except BaseException:
            self.remove_own([name])
            raise
        logger.info("wrote %s", self / name)

    def remove_own(self, names: Iterable[str]) -> None:
        """Recursively delete subfolders. Callers must only pass ones they wrote in this application."""
        for name in names:
            self._system.delete(self._path_class(self / name), True)

    @contextmanager
    def draft(self) -> Iterator[str]:
        """Yield the path of a new hidden staging subfolder, deleting it when the block exits."""
        path = self / f"_draft-{uuid.uuid4().hex}"
        self._system.mkdirs(self._path_class(path))
        try:
            yield path
        finally:
            self._system.delete(self._path_class(path), True)

    def draft_until_exit(self) -> str:
        """Return the path of a new temporary subfolder that is deleted when the application exits."""
        path = self / f"intermediate-{uuid.uuid4().hex}"
        self._system.mkdirs(self._path_class(path))
        self._system.deleteOnExit(self._path_class(path))
        return path

    @contextmanager
    def publish(self, name: str) -> Iterator[str]:
        """Yield a staging path that is renamed to the new subfolder ``name`` if the block succeeds."""
        with self.draft() as path:
            yield path
            if name in self:
                raise FileExistsError(f"{self / name} has already been published")
            self._rename(path, name)
        logger.info("published %s", self / name)

    def absorb(self, staging_dir: str) -> None:
        """Move the files in each staged partition into the partition of the same name in this folder."""
        existing_partitions = set(self.names())
        for partition in Folder(self.spark, staging_dir).names():
            files = (
                Folder(self.spark, f"{staging_dir}/{partition}").names()
                if partition in existing_partitions
                else None
            )
            for name in (
                [partition]
                if files is None
                else (f"{partition}/{file}" for file in files)
            ):
                self._rename(f"{staging_dir}/{name}", name)

    def _rename(self, source: str, name: str) -> None:
        if not self._system.rename(
            self._path_class(source), self._path_class(self / name)
        ):
            raise OSError(f"could not publish {self / name}")

    def replace_file(self, name: str, staged_file: str) -> None:
        """Atomically move a fully written file to ``name``, overwriting any existing file."""
        source = self._path_class(staged_file)
        target = self._path_class(self / name)
        if self._system.isDirectory(target):
            raise IsADirectoryError(self / name)
        if self._is_local:
            self._rename(staged_file, name)
        else:
            options = self._hadoop("fs.Options$Rename")
            context = self._hadoop("fs.FileContext").getFileContext(
                self._system.getUri(), self._settings
            )
            context.rename(
                source, target, self._java_array(options, [options.OVERWRITE])
            )
        logger.info("published %s", self / name)

    def can_splice(self) -> bool:
        """Return whether the file system can concatenate files without copying data, as HDFS does."""
        supports_concat = self._system.hasPathCapability(
            self._path_class(self.path), "fs.capability.paths.concat"
        )
        return supports_concat and not self._is_local

    def splice(self, header: bytes) -> str:
        """Concatenate a header and this staging folder's part files into one file, and return its path."""
        parts = [self._path_class(self / name) for name in self.names()]
        if not parts:
            return self.write_file("_joined", header)
        parts.insert(0, self._path_class(self.write_file("_header", header)))
        self._system.concat(
            self._path_class(self.write_file("_joined", b"")),
            self._java_array(self._path_class, parts),
        )
        return self / "_joined"


def split_path(spark: SparkSession, path: str) -> tuple[Folder, str]:
    """Split ``path`` into its parent folder and base name."""
    parent, name = posixpath.split(str(path).rstrip("/"))
    return Folder(spark, parent or "."), name
