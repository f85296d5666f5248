"""Read and write a tokenized corpus as compressed binary files, sorted by document id.

A file consists of the magic bytes ``CTIDS001`` followed by blocks. All numbers are little-endian.

    block:  body length (u64), CRC-32 of the body (u32), body
    body:   number of documents n (u32), CRC-32 of the decoded ids (u32),
            n document ids (i64), n lengths (i64), range-coded ids

A block indexes the documents that end in it; a long document may start in an earlier block of the
same file. The coder (:mod:`clicktide.llm.range_coder`) is reset for every block.
"""

from __future__ import annotations

import itertools
import struct
import zlib
from collections.abc import Iterator
from functools import partial
from typing import BinaryIO, NamedTuple

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicktide.llm import range_coder
from clicktide.llm.support import files
from clicktide.llm.support.arrays import lengths_to_bounds, to_binary
from clicktide.llm.support.tasks import Batches, map_batches, rebatch, text_bytes
from clicktide.llm.support.tokenizing import TOKEN_ID_DTYPE, DocumentEncoder
from clicktide.sources.filesystem import Folder

_FILE_MAGIC = b"CTIDS001"
_BLOCK_HEADER = struct.Struct("<QI")
_BODY_HEADER = struct.Struct("<II")
_MAX_BODY_BYTES = 1 << 31


class DamagedTokenFile(ValueError):
    """Raised when a file is truncated or does not match its checksums or its manifest."""


class _Block(NamedTuple):
    doc_ids: np.ndarray
    lengths: np.ndarray
    ids: np.ndarray


def write_token_files(
    docs: DataFrame, encoder: DocumentEncoder, folder: Folder, block_ids: int = 1 << 21
) -> None:
    """Tokenize every text in full and write one file per range partition of ``doc_id``.

    A null or empty text is encoded as just the end id. Rows with duplicate ids are all written,
    sorted by text. Rows with a null id cannot be ordered and are dropped.
    """
    if block_ids < 1:
        raise ValueError("block_ids must be positive")
    valid_df = docs.select(F.col("doc_id").cast("long"), text_bytes()).dropna()
    sorted_df = valid_df.repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    write_partition = partial(
        _write_file, encoder, files.prepare_output_folder(folder), block_ids
    )
    schema = "name string, part long, n_docs long, n_tokens long, n_bytes long"
    files.commit_files(map_batches(sorted_df, write_partition, schema), folder)


def read_token_files(folder: Folder) -> DataFrame:
    """Return (doc_id, start, ids) for each document, where ``start`` is its global token offset.

    ``ids`` holds little-endian unsigned 32-bit integers. A corrupt file fails the job.
    """
    # The manifest has only one row per writer task, so an unpartitioned window is safe.
    start = F.sum("n_tokens").over(Window.orderBy("part")) - F.col("n_tokens")
    manifest_df = files.read_manifest(folder).select(
        "path", "n_tokens", start.alias("start")
    )
    return map_batches(
        files.repartition_files(manifest_df),
        _read_files,
        "doc_id long, start long, ids binary",
    )


def _write_file(
    encoder: DocumentEncoder, folder_uri: str, block_ids: int, batches: Batches
):
    blocks = _encode_blocks(encoder, block_ids, batches)
    if (first_block := next(blocks, None)) is None:
        return
    partition_id = TaskContext.get().partitionId()
    name, stream = files.create_file(folder_uri, f"tokens-{partition_id:06}", ".ids")
    with stream:
        n_docs, n_tokens, n_bytes = 0, 0, stream.write(_FILE_MAGIC)
        for block in itertools.chain([first_block], blocks):
            header = _BODY_HEADER.pack(len(block.doc_ids), zlib.crc32(block.ids))
            index = (
                np.concatenate((block.doc_ids, block.lengths)).astype("<i8").tobytes()
            )
            body = header + index + range_coder.encode(block.ids)
            n_bytes += stream.write(
                _BLOCK_HEADER.pack(len(body), zlib.crc32(body)) + body
            )
            n_docs, n_tokens = n_docs + len(block.doc_ids), n_tokens + len(block.ids)
    yield [name], [partition_id], [n_docs], [n_tokens], [n_bytes]


def _encode_blocks(
    encoder: DocumentEncoder, block_ids: int, batches: Batches
) -> Iterator[_Block]:
    pending: list[_Block] = []
    for batch in rebatch(batches):
        ids, bounds = encoder.encode(batch["text"].to_pylist())
        pending.append(_Block(batch["doc_id"].to_numpy(), np.diff(bounds), ids))
        while sum(len(block.ids) for block in pending) > block_ids:
            doc_ids, lengths, ids = map(np.concatenate, zip(*pending))
            ends = np.cumsum(lengths) - lengths.sum() + len(ids)
            n_complete = np.searchsorted(ends, block_ids, "right")
            yield _Block(doc_ids[:n_complete], lengths[:n_complete], ids[:block_ids])
            pending = [
                _Block(doc_ids[n_complete:], lengths[n_complete:], ids[block_ids:])
            ]
    if pending:
        yield _Block(*map(np.concatenate, zip(*pending)))


def _read_files(batches: Batches):
    for file in (file for batch in batches for file in batch.to_pylist()):
        start = file["start"]
        carryover = np.empty(0, TOKEN_ID_DTYPE)
        with files.open_file(file["path"]) as stream:
            for block in _read_blocks(stream, file["path"]):
                ids, bounds = np.concatenate((carryover, block.ids)), lengths_to_bounds(
                    block.lengths
                )
                yield block.doc_ids, start + bounds[:-1], to_binary(ids, bounds)
                start, carryover = start + bounds[-1], ids[bounds[-1] :]
        if start - file["start"] != file["n_tokens"]:
            raise DamagedTokenFile(
                f"{file['path']} does not hold the ids that the manifest counts"
            )


def _read_blocks(stream: BinaryIO, path: str) -> Iterator[_Block]:
    def require(condition: bool, message: str) -> None:
        if not condition:
            raise DamagedTokenFile(f"{path}: {message}")

    require(stream.read(len(_FILE_MAGIC)) == _FILE_MAGIC, "wrong signature")
    while header := stream.read(_BLOCK_HEADER.size):
        require(len(header) == _BLOCK_HEADER.size, "cut off")
        size, checksum = _BLOCK_HEADER.unpack(header)
        require(_BODY_HEADER.size < size < _MAX_BODY_BYTES, "impossible block length")
        body = stream.read(size)
        require(
            len(body) == size and zlib.crc32(body) == checksum, "wrong block checksum"
        )
        n_docs, ids_checksum = _BODY_HEADER.unpack_from(body)
        index = np.frombuffer(body, "<i8", 2 * n_docs, _BODY_HEADER.size)
        ids = range_coder.decode(body[_BODY_HEADER.size + index.nbytes :])
        require(zlib.crc32(ids) == ids_checksum, "wrong checksum of the decoded ids")
        yield _Block(index[:n_docs], index[n_docs:], ids)
