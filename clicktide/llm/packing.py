"""Pack tokenized documents into training sequences using sum-of-squares bin packing.

The algorithm counts open sequences by remaining capacity (gap) and places each piece so as to
minimize the sum of the squared counts (Csirik, Johnson, Kenyon, Orlin, Shor and Weber, 2006). This
keeps gaps of every size available, so most sequences end up exactly full. Since all pieces are
known in advance, they are packed longest first. Once the total capacity is enough for all pieces,
new sequences are no longer opened just to balance the gap counts.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktide.llm.support.arrays import lengths_to_bounds, concat_ranges, to_binary
from clicktide.llm.support.scratch import lasting_table
from clicktide.llm.support.tasks import Columns, map_groups, map_texts, text_bytes
from clicktide.llm.support.tokenizing import DocumentEncoder

_LAST_RESORT, _NOT_OPEN = 1 << 28, 1 << 29


def split_documents(
    docs: DataFrame, encoder: DocumentEncoder, capacity: int
) -> DataFrame:
    """Tokenize documents into (doc_id, piece, start, length, ids) rows.

    Only documents longer than ``capacity`` tokens are split. A null or empty text yields one piece
    containing just the EOS token. Duplicate rows and rows with a null id are preserved.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")

    def split_batch(batch: pa.RecordBatch) -> Columns:
        ids, bounds = encoder.encode(batch["text"].to_pylist())
        piece_counts = -(-np.diff(bounds) // capacity)
        row_idx = np.repeat(np.arange(len(batch)), piece_counts)
        piece_idx = concat_ranges(0, piece_counts)
        lengths = np.minimum(np.diff(bounds)[row_idx] - piece_idx * capacity, capacity)
        binary_ids = to_binary(ids, lengths_to_bounds(lengths))
        return (
            batch["doc_id"].take(row_idx),
            piece_idx,
            piece_idx * capacity,
            lengths,
            binary_ids,
        )

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_texts(docs.select("doc_id", text_bytes()), split_batch, schema)


def pack_pieces(
    pieces: DataFrame, capacity: int, group_pieces: int = 50_000
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, with no gaps between pieces.

    Pieces are hash-partitioned into groups of about ``group_pieces``. Each group reflects the
    length distribution of the corpus and is packed independently, using only the lengths.
    """
    indexed_pieces = lasting_table(
        pieces.select(
            F.struct("*").alias("row"), F.monotonically_increasing_id().alias("number")
        )
    )
    piece_hash = F.xxhash64("row.doc_id", "row.piece")
    num_groups = indexed_pieces.count() // group_pieces + 1
    # Rows with a null id would share the same hash and skew one group, so hash their row number.
    partition_hash = F.when(
        F.col("row.doc_id").isNull(), F.xxhash64("number")
    ).otherwise(piece_hash)
    grouped_pieces = indexed_pieces.select(
        "number",
        "row.length",
        piece_hash.alias("lot"),
        F.pmod(partition_hash, F.lit(num_groups)).alias("group"),
    )
    schema = "number long, sequence_id long, offset long"
    placements = map_groups(
        grouped_pieces, ["group"], partial(_pack_group, capacity, num_groups), schema
    )
    row = F.col("row")
    for name in ("sequence_id", "offset"):
        row = row.withField(name, F.col(name))
    return (
        indexed_pieces.join(placements, "number")
        .select(row.alias("row"))
        .select("row.*")
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Build one (sequence_id, ids, doc_ids, offsets) row per sequence; offsets are piece starts."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def pack_sum_of_squares(lengths: Sequence[int], capacity: int) -> list[tuple[int, int]]:
    """Return (sequence, offset) for each length in input order, breaking ties by tightest fit.

    Once the total capacity covers all lengths, a new sequence is opened only for a piece that fits
    in no existing one.
    """
    sequences_by_gap = defaultdict(list)
    # Change in the sum of squares when a sequence is removed from, or added to, each gap size.
    # Empty and full sequences are not counted.
    removal_cost = np.append(np.full(capacity, _NOT_OPEN, np.int32), np.int32(0))
    insertion_cost = np.append(np.int32(0), np.ones(capacity, np.int32))
    placements = []
    num_sequences = 0
    total_length = sum(lengths)
    for length in lengths:
        if not 0 < length <= capacity:
            raise ValueError(
                f"a piece of {length} ids does not fit a sequence of {capacity}"
            )
        if num_sequences * capacity >= total_length:
            removal_cost[capacity] = _LAST_RESORT
        new_gap = int(
            (removal_cost[length:] + insertion_cost[: capacity + 1 - length]).argmin()
        )
        gap = new_gap + length
        sequence = num_sequences if gap == capacity else sequences_by_gap[gap].pop()
        num_sequences += gap == capacity
        sequences_by_gap[new_gap].append(sequence)
        for changed_gap in {gap, new_gap} - {0, capacity}:
            count = len(sequences_by_gap[changed_gap])
            removal_cost[changed_gap] = 1 - 2 * count if count else _NOT_OPEN
            insertion_cost[changed_gap] = 1 + 2 * count
        placements.append((sequence, capacity - gap))
    return placements


def _pack_group(capacity: int, num_groups: int, pieces: pa.Table) -> Columns:
    sorted_pieces = pieces.sort_by([("length", "descending"), ("lot", "ascending")])
    sequences, offsets = np.array(
        pack_sum_of_squares(sorted_pieces["length"].to_pylist(), capacity)
    ).T
    return (
        sorted_pieces["number"],
        sequences * num_groups + pieces["group"][0].as_py(),
        offsets,
    )
