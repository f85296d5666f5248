"""Streaming binary file I/O from Spark tasks, on any file system that Arrow supports.

Each task attempt writes to unique file names. The folder's manifest is committed by Spark and lists
only files from successful attempts, so losing an executor cannot drop or duplicate data.
"""

from __future__ import annotations

import uuid
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktide.sources.filesystem import Folder

_MANIFEST = "manifest"
_BUFFER_BYTES = 1 << 20


def create_file(folder_uri: str, stem: str, suffix: str) -> tuple[str, pa.NativeFile]:
    """Create a uniquely named file in the folder and return its name and output stream."""
    name = f"{stem}-{uuid.uuid4().hex}{suffix}"
    filesystem, path = _resolve_filesystem(f"{folder_uri}/{name}")
    return name, filesystem.open_output_stream(
        path, compression=None, buffer_size=_BUFFER_BYTES
    )


def open_file(uri: str) -> pa.NativeFile:
    """Open an input stream over the file's raw bytes, without decompression."""
    filesystem, path = _resolve_filesystem(uri)
    return filesystem.open_input_stream(
        path, compression=None, buffer_size=_BUFFER_BYTES
    )


def prepare_output_folder(folder: Folder) -> str:
    """Create the folder and return its URI for tasks to use. Fail if it already has a manifest."""
    if (folder / _MANIFEST).exists():
        raise FileExistsError(f"{folder.path} has been written already")
    return folder.create().uri


def commit_files(files_df: DataFrame, folder: Folder) -> None:
    """Run the write tasks and commit their rows, which need a ``name`` column, as the manifest."""
    with folder.staging() as staging:
        files_df.write.parquet((staging / _MANIFEST).path)
        (staging / _MANIFEST).move_to(folder / _MANIFEST)


def read_manifest(folder: Folder) -> DataFrame:
    """Read the manifest and add a ``path`` column with each file's URI."""
    manifest_df = folder.spark.read.parquet((folder / _MANIFEST).path)
    return manifest_df.withColumn("path", F.concat(F.lit(f"{folder.uri}/"), "name"))


def repartition_files(files_df: DataFrame) -> DataFrame:
    """Repartition a file listing, which is so small that Spark would assign it to a single task."""
    spark = files_df.sparkSession
    return files_df.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")))


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    if not urlsplit(uri).scheme:
        return fs.LocalFileSystem(), uri
    return fs.FileSystem.from_uri(quote(uri, safe=":/@"))
