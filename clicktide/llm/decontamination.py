"""Detect benchmark contamination in training texts with spaced seeds, allowing word substitutions.

A seed is the hash of the words that a mask selects from a short span; the skipped words may differ.
The masks are chosen so that every overlap within the tolerance shares at least one seed, which
makes the search lossless (Kucherov, Noé and Roytberg, 2005).
"""

from __future__ import annotations

import itertools
import re
import string
import unicodedata
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktide.llm.support.scratch import lasting_table, scratch_tables
from clicktide.llm.support.tasks import (
    Batches,
    Columns,
    batch_rows,
    map_batches,
    map_texts,
    text_bytes,
)
from clicktide.llm.support.words import Words, make_translation_table, window_hashes
from clicktide.operators.skew import salted_join

_STRIP_PUNCTUATION_TABLE = make_translation_table(
    string.whitespace + string.punctuation
)
_NON_ASCII_PUNCTUATION = re.compile(r"[^\x00-\x7f\w]")

# The Bloom filter of benchmark seeds has between 2**17 and 2**22 blocks of 64 bits.
# An oversized benchmark sends more false positives to the join, but causes no false negatives.
_BLOOM_INDEX_BITS = range(17, 23)
# Offsets of the six-bit fields in a seed; each field sets one bit in the seed's block.
_BLOOM_HASH_SHIFTS = range(0, 42, 6)
_OVERLAP_SCHEMA = (
    "item_id long, start long, item_start long, n_words long, n_replaced long"
)


@dataclass(frozen=True)
class MatchTolerance:
    """Match criteria: an overlap is ``window`` aligned words with at most ``replaced`` mismatches.

    An item shorter than the window must match exactly and in full. An item with fewer words than a
    seed is ignored, since it would also match uncontaminated texts.
    """

    window: int = 13
    replaced: int = 2
    seed_words: int = 7

    def __post_init__(self) -> None:
        if self.replaced < 0 or not 0 < self.seed_words <= self.window - self.replaced:
            raise ValueError(
                "a seed must fit into the words of a window that are not replaced"
            )

    @cached_property
    def masks(self) -> list[tuple[int, ...]]:
        """The contiguous mask, followed by masks chosen greedily to cover all mismatch patterns."""

        def find_uncovered(
            mask: tuple[int, ...], patterns: list[set[int]]
        ) -> list[set[int]]:
            shifted = [
                {pos + shift for pos in mask} for shift in range(self.window - mask[-1])
            ]
            return [
                pattern
                for pattern in patterns
                if all(pattern & seed for seed in shifted)
            ]

        span = range(1, self.seed_words + self.replaced)
        candidates = [
            (0, *rest) for rest in itertools.combinations(span, self.seed_words - 1)
        ]
        masks = candidates[:1]
        uncovered = list(
            map(set, itertools.combinations(range(self.window), self.replaced))
        )
        while uncovered := find_uncovered(masks[-1], uncovered):
            masks.append(
                min(candidates, key=lambda mask: len(find_uncovered(mask, uncovered)))
            )
        return masks


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, tolerance: MatchTolerance = MatchTolerance()
) -> DataFrame:
    """Return (doc_id, contaminated, overlaps) for each row, given a benchmark of (item_id, text).

    Matching ignores case and punctuation. Each overlap has its ``item_id``, its word offset in the
    document (``start``) and in the item (``item_start``), its length (``n_words``) and its mismatch
    count (``n_replaced``). Null and empty texts never match. Duplicate rows and rows with a null id
    are reported like any other; duplicate benchmark items count once.
    """
    spark = docs.sparkSession
    with scratch_tables(spark) as materialize:
        items = materialize(
            map_texts(
                benchmark.select("item_id", text_bytes()).distinct(),
                partial(_compute_item_seeds, tolerance.masks),
                "item_id long, words binary, seeds array<long>, places array<long>",
            ).withColumn("item", F.monotonically_increasing_id())
        )
        item_seeds = _explode_seeds(items, "item")
        bloom_filter = spark.sparkContext.broadcast(_build_bloom_filter(item_seeds))
        texts = materialize(
            map_texts(
                docs.select("doc_id", text_bytes()),
                partial(_prefilter_texts, tolerance.masks, bloom_filter),
                "doc_id long, words binary, seeds array<long>, places array<long>",
            ).withColumn("row", F.monotonically_increasing_id())
        )
        hits = salted_join(
            _explode_seeds(texts, "row"), item_seeds, ["seed"], spread_by="row"
        )
        shift = F.col("row_place") - F.col("item_place")
        pairs = materialize(
            hits.groupBy("row", "item").agg(F.collect_set(shift).alias("shifts"))
        )
        candidates = (
            salted_join(
                pairs,
                items.select("item", "item_id", "words"),
                ["item"],
                spread_by="row",
            )
            .unionByName(
                texts.select("row", "words").dropna(), allowMissingColumns=True
            )
            .repartition("row")
            .sortWithinPartitions("row", F.col("item").asc_nulls_first())
        )
        overlaps = map_batches(
            candidates, partial(_verify, tolerance), f"row long, {_OVERLAP_SCHEMA}"
        )
        overlap_list = F.sort_array(
            F.collect_list(F.struct(*overlaps.columns[1:]))
        ).alias("overlaps")
        return lasting_table(
            texts.join(overlaps.groupBy("row").agg(overlap_list), "row", "left").select(
                "doc_id",
                F.col("overlaps").isNotNull().alias("contaminated"),
                F.coalesce("overlaps", F.array()).alias("overlaps"),
            )
        )


def _normalize_words(rows: pa.RecordBatch) -> Words:
    def normalize_unicode(text: bytes) -> bytes:
        folded = unicodedata.normalize("NFKC", text.decode(errors="replace")).casefold()
        return _NON_ASCII_PUNCTUATION.sub(" ", folded).encode()

    texts = [
        text if text.isascii() else normalize_unicode(text)
        for text in rows["text"].to_pylist()
    ]
    return Words(texts, _STRIP_PUNCTUATION_TABLE)


def _hash_seeds_by_mask(
    words: np.ndarray, masks: list[tuple[int, ...]]
) -> list[np.ndarray]:
    return [
        window_hashes(words, mask).view(np.int64) + i for i, mask in enumerate(masks)
    ]


def _compute_item_seeds(masks: list[tuple[int, ...]], rows: pa.RecordBatch) -> Columns:
    items = _normalize_words(rows).by_text()
    seeds = [_hash_seeds_by_mask(words, masks) for words in items]
    return (
        rows["item_id"],
        [words.tobytes() for words in items],
        [np.concatenate(by_mask) for by_mask in seeds],
        [
            np.concatenate([np.arange(len(hashes)) for hashes in by_mask])
            for by_mask in seeds
        ],
    )


def _explode_seeds(texts: DataFrame, key: str) -> DataFrame:
    exploded_seeds = F.inline(F.arrays_zip("seeds", "places")).alias(
        "seed", f"{key}_place"
    )
    return texts.select(key, exploded_seeds)


def _build_bloom_filter(seeds: DataFrame) -> np.ndarray:
    """Build a blocked Bloom filter: a seed's high bits pick the block, its low bits the bitmask."""
    index_bits = min(
        max(seeds.count().bit_length(), _BLOOM_INDEX_BITS[0]), _BLOOM_INDEX_BITS[-1]
    )
    bitmask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(seed, {n}) & 63))" for n in _BLOOM_HASH_SHIFTS
    )
    block_masks = seeds.groupBy(F.shiftrightunsigned("seed", 64 - index_bits)).agg(
        F.bit_or(F.expr(bitmask_sql))
    )
    indices, values = (column.to_numpy() for column in block_masks.toArrow().columns)
    blocks = np.zeros(1 << index_bits, np.int64)
    blocks[indices] = values
    return blocks


def _probe_bloom_filter(blocks: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Return the indices of the seeds that pass the Bloom filter."""
    seed_blocks = blocks.take(
        (seeds.view(np.uint64) >> 65 - len(blocks).bit_length()).view(np.int64)
    )
    indices = np.flatnonzero(seed_blocks >> (seeds & 63) & 1 != 0)
    for shift in _BLOOM_HASH_SHIFTS[1:]:
        indices = indices[
            seed_blocks[indices] >> (seeds[indices] >> shift & 63) & 1 != 0
        ]
    return indices


def _prefilter_texts(
    masks: list[tuple[int, ...]], bloom_filter: Broadcast, rows: pa.RecordBatch
) -> Columns:
    """Return the seeds that pass the Bloom filter, plus word hashes only for texts with a hit."""
    words = _normalize_words(rows)
    seeds, positions = ([[] for _ in range(len(rows))] for _ in range(2))
    for mask, hashes in zip(masks, _hash_seeds_by_mask(words.hashes, masks)):
        hit_indices = _probe_bloom_filter(bloom_filter.value, hashes)
        text_indices = np.searchsorted(words.bounds, hit_indices, "right") - 1
        in_bounds = hit_indices + mask[-1] < words.bounds[text_indices + 1]
        hit_indices = hit_indices[in_bounds]
        text_indices = text_indices[in_bounds]
        hits = np.column_stack(
            (
                text_indices,
                hashes[hit_indices],
                hit_indices - words.bounds[text_indices],
            )
        )
        for text_index, seed, position in hits.tolist():
            seeds[text_index].append(seed)
            positions[text_index].append(position)
    candidate_words = [
        words.hashes[start:stop].tobytes() if text_seeds else None
        for text_seeds, start, stop in zip(seeds, words.bounds, words.bounds[1:])
    ]
    return rows["doc_id"], candidate_words, seeds, positions


def _verify(tolerance: MatchTolerance, batches: Batches):
    """Verify candidate matches. Each document row must directly precede its candidate items."""

    def iter_overlaps():
        for row in (row for batch in batches for row in batch.to_pylist()):
            words = np.frombuffer(row["words"], np.uint64)
            if row["item"] is None:
                document = words
            for shift in row["shifts"] or ():
                for item_start, n_words, n_replaced in _find_aligned_runs(
                    document, words, shift, tolerance
                ):
                    yield row["row"], row[
                        "item_id"
                    ], item_start + shift, item_start, n_words, n_replaced

    return batch_rows(iter_overlaps(), lambda row: 0)


def _find_aligned_runs(
    document: np.ndarray, item: np.ndarray, shift: int, tolerance: MatchTolerance
):
    """Yield (item_start, n_words, n_replaced) for each run of matching windows at ``shift``."""
    is_short = len(item) < tolerance.window
    window, max_mismatches = (
        (len(item), 0) if is_short else (tolerance.window, tolerance.replaced)
    )
    start = max(-shift, 0)
    stop = min(len(item), len(document) - shift)
    is_match = item[start:stop] == document[start + shift : stop + shift]
    cum_mismatches = np.concatenate(([0], np.cumsum(~is_match)))
    valid_starts = np.flatnonzero(
        cum_mismatches[window:] - cum_mismatches[:-window] <= max_mismatches
    )
    for run in (
        np.split(valid_starts, np.flatnonzero(np.diff(valid_starts) > window) + 1)
        if len(valid_starts)
        else ()
    ):
        match_positions = run[0] + np.flatnonzero(is_match[run[0] : run[-1] + window])
        n_words = int(match_positions[-1] - match_positions[0] + 1)
        yield start + int(match_positions[0]), n_words, n_words - len(match_positions)
