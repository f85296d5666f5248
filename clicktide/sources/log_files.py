"""Delete lines from individual raw log files, preserving file names and line order."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicktide.runtime import materialize
from clicktide.sources.filesystem import Folder
from clicktide.sources.log_folders import BYTE_ORDER_MARK, read_log_lines

# The compression codec that Spark's text reader infers from each file extension.
_CODECS = {
    ".gz": "gzip",
    ".bz2": "bzip2",
    ".deflate": "deflate",
    ".lz4": "lz4",
    ".snappy": "snappy",
}


def read_lines_with_position(
    logs: Folder, log_dirs: Sequence[str] | None = None
) -> DataFrame:
    """Read log lines with their file ``path`` and ``place``, a sort key within that file.

    If ``log_dirs`` is given, files in other date folders are not opened.
    """
    lines = read_log_lines(logs)
    if log_dirs is not None:
        lines = lines.filter(F.col("log_dir").isin(*log_dirs))
    position = F.struct(
        "_metadata.file_block_start", F.monotonically_increasing_id()
    ).alias("place")
    return lines.select("*", F.col("_metadata.file_path").alias("path"), position)


def rewrite_files(
    logs: Folder, paths: DataFrame, flag_lines: Callable[[DataFrame], DataFrame]
) -> None:
    """Rewrite the (log_dir, path) files, keeping the lines for which ``flag_lines`` sets ``stays``.

    Each file is replaced atomically, so an interruption loses no lines. Streams track processed
    files by name and will not reprocess a rewritten file.
    """
    codec_cases = [
        F.when(F.col("path").endswith(suffix), codec)
        for suffix, codec in _CODECS.items()
    ]
    files = materialize(
        paths.distinct().withColumns(
            {
                "file": F.monotonically_increasing_id(),
                "codec": F.coalesce(*codec_cases, F.lit("none")),
            }
        )
    )
    for codec, log_dirs in (
        files.groupBy("codec").agg(F.collect_set("log_dir")).collect()
    ):
        codec_files = files.filter(F.col("codec") == codec).select("path", "file")
        lines = flag_lines(
            read_lines_with_position(logs, log_dirs).join(codec_files, "path")
        ).filter("stays")
        with logs.staging() as staging:
            _prepare_lines_for_rewrite(lines).write.partitionBy("file").text(
                (staging / "lines").path, codec
            )
            for path, file_id in codec_files.toLocalIterator():
                folder = staging / f"lines/file={file_id}"
                if not folder.exists():
                    lines.select("line").limit(0).write.text(folder.path, codec)
                (name,) = folder.find("part-*")
                (folder / name).take_place_of(Folder(logs.spark, unquote(path)))


def _prepare_lines_for_rewrite(lines: DataFrame) -> DataFrame:
    """Restore line order and double any BOM at the start of a file, since readers strip one."""
    line = F.col("line")
    is_first = F.row_number().over(Window.partitionBy("file").orderBy("place")) == 1
    bom_prefix = F.when(
        is_first & line.startswith(BYTE_ORDER_MARK), BYTE_ORDER_MARK
    ).otherwise("")
    escaped = lines.select("file", "place", F.concat(bom_prefix, line).alias("line"))
    return escaped.sortWithinPartitions("file", "place").drop("place")
