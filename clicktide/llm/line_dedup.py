"""Deduplicate blocks of whole lines across documents using pairwise alignment.

A duplicate block can only consist of lines that all appear in earlier documents. For each minimal
span of such lines (one just long enough to be removed), the rarest line selects a source document:
the first document containing that line. Because rarity is relative, no frequency cutoff is needed,
and a block shared by a million documents produces a million pairs instead of a quadratic number.
The spans are then aligned with the source using patience diff, and the common blocks are removed
from the later document.

The source may not contain the span if the rarest line first appeared without the other lines. These
unmatched spans are joined by hash against the spans of all documents, so no duplicate is missed.
"""

from __future__ import annotations

import hashlib
import itertools
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktide.llm import patience
from clicktide.llm.support.scratch import lasting_table, scratch_tables
from clicktide.llm.support.tasks import Batches, batch_rows, map_batches, ship_library
from clicktide.operators.skew import hash_salt, salted_join

_TRIM_CHARS = " \t\v\f\r"
_REQUEST_LINE_TYPE = "struct<line: int, hash: long, size: int>"
_SPAN_SCHEMA = "doc_id long, version long, line int, n_lines int"


class _Line(NamedTuple):
    line: int
    hash: int
    size: int


def find_repeated_blocks(docs: DataFrame, min_chars: int = 50) -> DataFrame:
    """Find blocks of consecutive lines that also appear in a document with a smaller id.

    Lines are trimmed and compared by 64-bit hash. Blank lines are neither compared nor numbered.
    A block must have at least ``min_chars`` characters, which excludes short lines that match by
    chance. Repeats within a document, or between rows with the same id, do not count as
    duplicates. Rows with a null id or text are ignored.

    Returns:
        A DataFrame with ``doc_id``; ``version``, a hash that distinguishes texts with the same id;
        the block's zero-based first ``line`` and its ``n_lines``; and its ``source_id`` and
        ``source_line``. Blocks may overlap.
    """
    if min_chars < 1:
        raise ValueError("min_chars must be positive")
    with scratch_tables(docs.sparkSession) as materialize:
        lines = materialize(_hash_lines(docs))
        shared_lines = materialize(_find_shared_lines(lines, min_chars))
        requests = materialize(
            map_batches(
                _filter_previously_seen(shared_lines),
                partial(_select_source_docs, min_chars),
                f"source_id long, doc_id long, version long, lines array<{_REQUEST_LINE_TYPE}>",
            ).withColumn("salt", hash_salt("doc_id"))
        )
        alignment_input = (
            requests.unionByName(
                _build_salted_sources(lines, requests), allowMissingColumns=True
            )
            .repartition("source_id", "salt")
            .sortWithinPartitions(
                "source_id", "salt", F.col("doc_id").asc_nulls_first()
            )
        )
        aligned = materialize(
            map_batches(
                alignment_input,
                partial(_align_pairs, min_chars),
                f"{_SPAN_SCHEMA}, source_id long, source_line int, stretch long",
            )
        )
        blocks = aligned.filter("stretch IS NULL").drop("stretch")
        unmatched = aligned.filter("stretch IS NOT NULL").drop(
            "source_id", "source_line"
        )
        if not unmatched.isEmpty():
            blocks = blocks.unionByName(
                _resolve_unmatched_spans(unmatched, shared_lines, min_chars)
            )
        return lasting_table(blocks)


def remove_repeated_lines(
    docs: DataFrame, min_chars: int = 50, count_as: str | None = None
) -> DataFrame:
    """Remove the blocks found by :func:`find_repeated_blocks` from each ``text``.

    All rows and columns are returned. Blank lines are removed along with the preceding line, and a
    text that loses all its non-blank lines becomes empty. Everything else is preserved byte for
    byte. If set, ``count_as`` names an output column for the number of lines removed.
    """
    spans = F.collect_list(F.array("line", "n_lines")).alias("spans")
    spans_by_doc = (
        find_repeated_blocks(docs, min_chars).groupBy("doc_id", "version").agg(spans)
    )
    rows = docs.select(F.struct("*").alias("row"), "doc_id", "text", _version())
    has_spans = F.col("spans").isNotNull()
    ship_library(docs.sparkSession)
    # Mark as nondeterministic, or a downstream filter would run the UDF again in a second worker.
    remove_spans_udf = F.arrow_udf(
        _remove_line_spans, "text binary, n_lines long"
    ).asNondeterministic()
    cleaned = rows.join(spans_by_doc, ["doc_id", "version"], "left").withColumn(
        "cut",
        remove_spans_udf(F.when(has_spans, F.col("text").cast("binary")), "spans"),
    )
    row = F.col("row").withField(
        "text", F.coalesce(F.col("cut.text").cast("string"), "text")
    )
    if count_as:
        row = row.withField(count_as, F.col("cut.n_lines"))
    return cleaned.select(row.alias("row")).select("row.*")


def _version() -> Column:
    return F.xxhash64("text").alias("version")


def _hash_lines(docs: DataFrame) -> DataFrame:
    trimmed = F.transform(
        F.split("text", "\n"), lambda line: F.btrim(line, F.lit(_TRIM_CHARS))
    )
    texts = docs.select(F.col("doc_id").cast("long"), _version(), "text").dropna()
    numbered_lines = F.posexplode_outer(F.array_remove(trimmed, "")).alias(
        "line", "content"
    )
    return (
        texts.select("doc_id", "version", numbered_lines)
        .selectExpr(
            "doc_id",
            "version",
            "line",
            "xxhash64(content) hash",
            "length(content) size",
        )
        .dropna(subset="line")
    )


def _find_shared_lines(lines: DataFrame, min_chars: int) -> DataFrame:
    """Collect each document's shared lines, with their occurrence counts and first document ids."""
    shared_line_stats = (
        lines.groupBy("hash")
        .agg(F.count("*"), F.min("doc_id"), F.max("doc_id"))
        .toDF("hash", "uses", "first", "last")
        .filter("first < last")
    )
    sorted_lines = F.sort_array(
        F.collect_set(F.struct(*_Line._fields, "uses", "first"))
    )
    return (
        salted_join(lines, shared_line_stats, ["hash"], spread_by="doc_id")
        .groupBy("doc_id", "version")
        .agg(sorted_lines.alias("lines"), F.sum("size").alias("size"))
        .filter(F.col("size") >= min_chars)
        .drop("size")
    )


def _filter_previously_seen(shared_lines: DataFrame) -> DataFrame:
    seen_lines = F.filter("lines", lambda line: line["first"] < F.col("doc_id"))
    return shared_lines.withColumn("lines", seen_lines).filter("size(lines) > 0")


def _parse_lines(row: dict) -> list[_Line]:
    return [_Line(line["line"], line["hash"], line["size"]) for line in row["lines"]]


def _select_source_docs(min_chars: int, batches: Batches):
    def iter_requests():
        for doc in (doc for batch in batches for doc in batch.to_pylist()):
            lines = _parse_lines(doc)
            # Break frequency ties by the newest line, whose source most likely has the whole span.
            rarity_keys = [(stats["uses"], -stats["first"]) for stats in doc["lines"]]
            lines_by_source = defaultdict(set)
            for span in _find_minimal_spans(lines, min_chars):
                lines_by_source[-min(rarity_keys[span])[1]].update(lines[span])
            for source_id, request_lines in lines_by_source.items():
                yield source_id, doc["doc_id"], doc["version"], sorted(
                    map(tuple, request_lines)
                )

    return batch_rows(iter_requests(), lambda row: 64 * len(row[-1]))


def _find_minimal_spans(lines: Sequence[_Line], min_chars: int) -> Iterator[slice]:
    """Yield the shortest contiguous spans of ``min_chars`` or more, from and up to each line."""
    prefix_sums = [0, *itertools.accumulate(line.size for line in lines)]
    forward = {
        (i, bisect_left(prefix_sums, size + min_chars))
        for i, size in enumerate(prefix_sums)
    }
    backward = {
        (bisect_right(prefix_sums, size - min_chars) - 1, i)
        for i, size in enumerate(prefix_sums)
    }
    for start, stop in sorted(forward | backward):
        if 0 <= start and stop <= len(lines):
            if lines[stop - 1].line - lines[start].line == stop - 1 - start:
                yield slice(start, stop)


def _hash_spans(
    lines: Sequence[_Line], spans: Iterable[slice]
) -> Iterator[tuple[int, int, int]]:
    """Yield (line, n_lines, hash) for each span."""
    hashes = np.array([line.hash for line in lines], "<i8")
    for span in spans:
        span_hash = int.from_bytes(
            hashlib.blake2b(hashes[span], digest_size=8).digest(), signed=True
        )
        yield lines[span.start].line, span.stop - span.start, span_hash


def _build_salted_sources(lines: DataFrame, requests: DataFrame) -> DataFrame:
    """Return each source document's line hashes, replicated for every salt in its requests."""
    source_salts = requests.groupBy(F.col("source_id").alias("doc_id")).agg(
        F.collect_set("salt").alias("salts")
    )
    ordered_hashes = F.sort_array(F.collect_set(F.struct("line", "hash")))["hash"]
    return (
        lines.join(source_salts, "doc_id", "left_semi")
        .groupBy("doc_id", "version")
        .agg(ordered_hashes.alias("hashes"))
        .join(source_salts, "doc_id")
        .select(
            F.col("doc_id").alias("source_id"),
            F.explode("salts").alias("salt"),
            "hashes",
        )
    )


def _align_pairs(min_chars: int, batches: Batches):
    """Emit the common blocks of each document pair and the hashes of any spans left uncovered.

    Each source is sorted directly before its requests, so only one is held in memory at a time.
    """

    def align_request(request: dict, sources: list[_SourceIndex]):
        doc_key = request["doc_id"], request["version"]
        lines, covered = _parse_lines(request), set()
        for source in sources:
            for line, n_lines, source_line in source.common_blocks(lines):
                covered.update(range(line, line + n_lines))
                yield *doc_key, line, n_lines, request["source_id"], source_line, None
        if len(covered) < len(lines):
            is_covered = [line.line in covered for line in lines]
            unmatched = (
                span
                for span in _find_minimal_spans(lines, min_chars)
                if not all(is_covered[span])
            )
            for line, n_lines, span_hash in _hash_spans(lines, unmatched):
                yield *doc_key, line, n_lines, None, None, span_hash

    def iter_spans():
        rows = (row for batch in batches for row in batch.to_pylist())
        for _, group in itertools.groupby(
            rows, lambda row: (row["source_id"], row["salt"])
        ):
            sources = []
            for row in group:
                if row["doc_id"] is None:
                    sources.append(_SourceIndex(row["hashes"], min_chars))
                else:
                    yield from align_request(row, sources)

    return batch_rows(iter_spans(), lambda row: 0)


def _resolve_unmatched_spans(
    unmatched: DataFrame, shared_lines: DataFrame, min_chars: int
) -> DataFrame:
    """Return a block for each unmatched span that appears in full in an earlier document.

    A single-line span is never unmatched, since its source is the first document with that line.
    """

    def iter_span_hashes(batches: Batches):
        for doc in (doc for batch in batches for doc in batch.to_pylist()):
            lines = _parse_lines(doc)
            multiline_spans = (
                span
                for span in _find_minimal_spans(lines, min_chars)
                if span.stop - span.start > 1
            )
            for line, _, span_hash in _hash_spans(lines, multiline_spans):
                yield doc["doc_id"], line, span_hash

    source_spans = map_batches(
        shared_lines.filter(F.array_min("lines.size") < min_chars),
        lambda batches: batch_rows(iter_span_hashes(batches), lambda row: 0),
        "source_id long, source_line int, stretch long",
    )
    first_occurrences = source_spans.groupBy("stretch").agg(
        F.min(F.struct("source_id", "source_line")).alias("first")
    )
    return (
        salted_join(
            unmatched.distinct(), first_occurrences, ["stretch"], spread_by="doc_id"
        )
        .select("doc_id", "version", "line", "n_lines", "first.*")
        .filter("source_id < doc_id")
    )


class _SourceIndex:
    """Line hash index of a source document, used to restrict alignment to lines that can match."""

    def __init__(self, hashes: list[int], min_chars: int) -> None:
        self._hashes, self._min_chars = hashes, min_chars
        self._places = patience.index_positions(hashes, 0, len(hashes))

    def common_blocks(self, lines: list[_Line]) -> Iterator[tuple[int, int, int]]:
        """Yield (line, n_lines, source_line) for each block shared with the source.

        The alignment preserves the order of both documents. An unaligned line may have been moved
        or repeated, so it is retried against its first occurrence in the source.
        """
        lines_by_number = {line.line: line for line in lines}
        covered = set()
        hashes = [line.hash for line in lines]
        fallback_matches = (
            (self._places[h][0], i) for i, h in enumerate(hashes) if h in self._places
        )
        for source_line, index in itertools.chain(
            self._align(hashes), fallback_matches
        ):
            if (line_number := lines[index].line) not in covered:
                block = self._grown(
                    lines_by_number, line_number, source_line - line_number
                )
                if sum(lines_by_number[n].size for n in block) >= self._min_chars:
                    covered.update(block)
                    yield block.start, len(
                        block
                    ), block.start + source_line - line_number

    def _align(self, hashes: list[int]) -> list[patience.Match]:
        positions = sorted(pos for h in set(hashes) for pos in self._places.get(h, ()))
        matches = patience.align([self._hashes[pos] for pos in positions], hashes)
        return [(positions[old], new) for old, new in matches]

    def _grown(self, lines: dict[int, _Line], line_number: int, offset: int) -> range:
        """Extend an aligned line in both directions for as long as the two documents match."""

        def matches_source(n: int) -> bool:
            in_both = n in lines and 0 <= n + offset < len(self._hashes)
            return in_both and lines[n].hash == self._hashes[n + offset]

        start, stop = line_number, line_number + 1
        while matches_source(start - 1):
            start -= 1
        while matches_source(stop):
            stop += 1
        return range(start, stop)


def _remove_line_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    def remove_blocks(text: bytes, blocks: list[list[int]]) -> tuple[bytes, int]:
        lines_to_remove = {
            line for start, count in blocks for line in range(start, start + count)
        }
        output_lines, line_number = [], -1
        for line in text.split(b"\n"):
            line_number += bool(line.strip(_TRIM_CHARS.encode()))
            if line_number not in lines_to_remove:
                output_lines.append(line)
        return (
            b"\n".join(output_lines) if len(lines_to_remove) <= line_number else b""
        ), len(lines_to_remove)

    pairs = zip(texts.to_pylist(), spans.to_pylist())
    results = [
        remove_blocks(text, blocks) if blocks else (None, 0) for text, blocks in pairs
    ]
    return pa.array(results, pa.struct({"text": pa.binary(), "n_lines": pa.int64()}))
