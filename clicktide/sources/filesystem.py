"""Hadoop file system operations that Spark's readers and writers don't provide."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing, contextmanager
from functools import cached_property

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_SAFE_NAME_PATTERN = re.compile(r"[A-Za-z0-9][A-Za-z0-9_.-]*")
_MAX_CONCURRENT_MOVES = 16


def validate_path_segment(name: str) -> str:
    """Validate that an untrusted name is a single path segment, to prevent path traversal."""
    if not _SAFE_NAME_PATTERN.fullmatch(name):
        raise ValueError(f"{name!r} is not a plain folder name")
    return name


class Folder:
    """A folder on any file system the session can access: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path)

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def __repr__(self) -> str:
        return f"Folder({self.path!r})"

    def child(self, name: str) -> Folder:
        """Return a direct subfolder. Use this for untrusted names to prevent path traversal."""
        return self / validate_path_segment(name)

    @property
    def uri(self) -> str:
        """The fully qualified URI, which resolves the same way on every node."""
        return self._file_system.makeQualified(self._location).toString()

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        return self._file_system.exists(self._location)

    def create(self) -> Folder:
        """Create the folder and any missing parents."""
        self._file_system.mkdirs(self._location)
        return self

    def find(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob such as ``day=*``."""
        depth = pattern.count("/") + 1
        matches = self._file_system.globStatus((self / pattern)._location) or []
        return sorted(
            "/".join(match.getPath().toString().split("/")[-depth:])
            for match in matches
        )

    def move_to(self, target: Folder) -> None:
        """Rename the folder to ``target``, which must not exist yet."""
        self._file_system.mkdirs(target._location.getParent())
        if target.exists() or not self._file_system.rename(
            self._location, target._location
        ):
            raise OSError(f"cannot move {self.path} to {target.path}")

    def move_unless_present(self, target: Folder) -> None:
        """Rename the folder to ``target`` unless it already exists, so retries are idempotent."""
        if not target.exists():
            self.move_to(target)

    def move_each(
        self,
        pattern: str,
        get_target: Callable[[str], Folder],
        unless_present: bool = False,
    ) -> None:
        """Rename each subfolder that matches a glob to ``get_target(name)``.

        Renames are I/O-bound, so they run concurrently. All are attempted before the first
        failure is raised.
        """
        move = Folder.move_unless_present if unless_present else Folder.move_to
        with ThreadPoolExecutor(_MAX_CONCURRENT_MOVES) as pool:
            futures = [
                pool.submit(move, self / name, get_target(name))
                for name in self.find(pattern)
            ]
        for future in futures:
            future.result()

    def take_place_of(self, target: Folder) -> None:
        """Atomically rename this file to ``target``, overwriting it."""
        jvm = self.spark._jvm
        gateway = self.spark.sparkContext._gateway
        rename_enum = getattr(jvm, "org.apache.hadoop.fs.Options$Rename")
        options = gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        file_context = getattr(jvm, "org.apache.hadoop.fs.FileContext").getFileContext(
            self._file_system.getUri(), self.spark._jsc.hadoopConfiguration()
        )
        file_context.rename(self._location, target._location, options)

    def write_bytes(self, name: str, content: bytes) -> Folder:
        """Atomically write a small file in this folder. The file must not exist yet."""
        temp_file = self / f"_draft-{uuid.uuid4().hex}"
        with closing(self._file_system.create(temp_file._location)) as stream:
            stream.write(content)
        temp_file.move_to(self / name)
        return self / name

    def has_fact(self, name: str) -> bool:
        """Return whether :meth:`pin` has written a metadata file with this name."""
        return (self / f"_{name}").exists()

    def fact(self, name: str) -> str | None:
        """Return the metadata value that :meth:`pin` stored under this name, or None."""
        if not self.has_fact(name):
            return None
        with closing(self._file_system.open((self / f"_{name}")._location)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def pin(self, name: str, value: str) -> None:
        """Write a small metadata file, or verify that the existing one holds the same value."""
        stored_value = self.fact(name)
        if stored_value is None:
            self.write_bytes(f"_{name}", value.encode())
        elif stored_value != value:
            raise ValueError(
                f"{self.path} was written with the {name} {stored_value}, not {value}"
            )

    def temporary_child(self, name: str) -> Folder:
        """Create a subfolder that is deleted when the application exits."""
        child = self._new_child(name)
        self._file_system.deleteOnExit(child._location)
        return child

    @contextmanager
    def staging(self, unless_it_has: str | None = None) -> Iterator[Folder]:
        """Create a staging subfolder that readers ignore, and delete it if the block succeeds.

        The subfolder is kept if it contains the marker entry named by ``unless_it_has``.
        """
        child = self._new_child(f"_staging/{uuid.uuid4().hex}")
        yield child
        if not (unless_it_has and (child / unless_it_has).exists()):
            self._file_system.delete(child._location, True)

    def abandoned_stagings(self) -> list[Folder]:
        """Return the staging folders left behind by failed or interrupted runs."""
        return [self / name for name in self.find("_staging/*")]

    def _new_child(self, name: str) -> Folder:
        child = self / name
        if child.exists():
            raise FileExistsError(child.path)
        return child.create()

    @cached_property
    def _location(self) -> JavaObject:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self) -> JavaObject:
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())
