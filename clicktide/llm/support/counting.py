"""Exact corpus-wide counts of hashed n-grams, joined back to the texts that contain them.

A corpus has about as many distinct n-grams as words, so the counts are too large to broadcast and
too expensive to join row by row. Instead, the texts are stored in chunks of bounded size. Each
chunk pre-aggregates its keys and shuffles the partial counts, packed by hash range, to buckets of
roughly one chunk's size. Each bucket sums them and returns only the totals, in the original key
order. A key is shuffled at most once per chunk regardless of its frequency, which avoids skew.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktide.llm.support.arrays import from_binary, run_starts, to_binary
from clicktide.llm.support.scratch import Materializer
from clicktide.llm.support.tasks import (
    Batches,
    Columns,
    map_batches,
    map_cogroups,
    map_groups,
    rebatch,
)

# A task needs about 40x this much memory. Larger chunks produce fewer, larger shuffle records.
CHUNK_BYTES = 3 << 20

# Maps a chunk's rows to its distinct uint64 keys, sorted ascending, and their counts in the chunk.
KeyCounter = Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]]


class ChunkedCorpus:
    """Rows with a binary ``text`` column, materialized so that task retries see the same chunks."""

    def __init__(
        self, rows: DataFrame, materialize: Materializer, chunk_bytes: int = CHUNK_BYTES
    ) -> None:
        chunks_df = map_batches(
            rows, partial(_serialize_chunks, chunk_bytes), "size long, content binary"
        )
        self._chunks = materialize(
            chunks_df.withColumn("chunk", F.monotonically_increasing_id())
        )
        self._buckets = (
            self._chunks.agg(F.sum("size")).first()[0] or 0
        ) // chunk_bytes + 1
        self._keep = materialize

    def count(self, counter: KeyCounter) -> DataFrame:
        """Compute corpus-wide totals for each chunk's keys, as input to :meth:`map_with_totals`.

        The ``n_keys`` column sums to the number of keys with a nonzero total, and ``n_counted``
        sums to the grand total over all keys.
        """
        partial_counts_df = map_batches(
            self._chunks,
            partial(_emit_partial_counts, counter, self._buckets),
            "chunk long, bucket long, keys binary, counts binary",
        )
        schema = "chunk long, bucket long, totals binary, n_keys long, n_counted long"
        return self._keep(
            map_groups(partial_counts_df, ["bucket"], _merge_partial_counts, schema)
        )

    def map_with_totals(
        self,
        count_dfs: Sequence[DataFrame],
        func: Callable[[pa.RecordBatch, list[np.ndarray]], Columns],
        schema: str,
    ) -> DataFrame:
        """Apply ``func`` to each chunk's rows and its key totals from each of ``count_dfs``."""
        tagged_dfs = [
            df.withColumn("count", F.lit(i)) for i, df in enumerate(count_dfs)
        ]
        totals_df = reduce(DataFrame.unionByName, tagged_dfs).drop(
            "n_keys", "n_counted"
        )
        count_ids = range(len(count_dfs))

        def process_chunk(chunk: pa.Table, chunk_totals: pa.Table) -> Columns:
            buffers = chunk_totals["totals"].to_pylist()
            order = np.argsort(chunk_totals["bucket"].to_numpy())
            row_count_ids = chunk_totals["count"].to_numpy()[order]
            totals = [
                b"".join(buffers[row] for row in order[row_count_ids == i])
                for i in count_ids
            ]
            del buffers
            return func(
                _deserialize_chunk(chunk["content"][0]),
                [np.frombuffer(t, np.int64) for t in totals],
            )

        return map_cogroups(self._chunks, totals_df, ["chunk"], process_chunk, schema)


def _serialize_chunks(chunk_bytes: int, batches: Batches):
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    for batch in rebatch(batches, chunk_bytes):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
            writer.write_batch(batch)
        yield [batch.nbytes], [sink.getvalue().to_pybytes()]


def _deserialize_chunk(content: pa.BinaryScalar) -> pa.RecordBatch:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return pa.ipc.open_stream(content.as_py(), options=options).read_next_batch()


def _emit_partial_counts(counter: KeyCounter, num_buckets: int, batches: Batches):
    for batch in batches:
        for chunk_id, content in zip(batch["chunk"].to_pylist(), batch["content"]):
            keys, counts = counter(_deserialize_chunk(content))
            bucket_ids = ((keys >> 32) * num_buckets >> 32).astype(np.int64)
            starts = run_starts(bucket_ids)
            bounds = np.append(starts, len(keys))
            packed = to_binary(keys, bounds), to_binary(
                counts.astype(np.uint32), bounds
            )
            yield np.full(len(starts), chunk_id), bucket_ids[starts], *packed


def _merge_partial_counts(partials: pa.Table) -> Columns:
    keys, bounds = from_binary(partials["keys"], np.uint64)
    counts, _ = from_binary(partials["counts"], np.uint32)
    _, key_indices = np.unique(keys, return_inverse=True)
    totals = np.bincount(key_indices, counts).astype(np.int64)
    is_first = np.arange(len(partials)) == 0
    summary = is_first * np.count_nonzero(totals), is_first * totals.sum()
    return (
        partials["chunk"],
        partials["bucket"],
        to_binary(totals[key_indices], bounds),
        *summary,
    )
