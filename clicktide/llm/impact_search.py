"""Exact top-k inner-product search with impact-ordered, score-at-a-time indexes.

The corpus is partitioned into shards and the queries into blocks, both of bounded size. Each task
indexes one shard and runs one query block against it; the per-shard top-k results are then merged
for each query.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktide.llm.support.arrays import run_starts
from clicktide.llm.support.scratch import lasting_table, scratch_tables
from clicktide.llm.support.tasks import Columns, rows_to_columns, map_groups
from clicktide.operators.ranking import top_n_per_group
from clicktide.operators.skew import hash_salt

# Components are quantized to this many impact levels on either side of zero.
_IMPACT_LEVELS = 24
# Cumulative fractions of the postings at which to check for early termination.
_PASS_FRACTIONS = (0.6, 0.7, 0.8, 0.9, 1.0)
# Stop scanning once the score bounds leave at most this fraction of the rows as top-k candidates.
_RESCORE_FRACTION = 1 / 16


def quantize_vector(vector: Column, scale: int) -> Column:
    """Return ``floor(scale * x)`` for each component, or null if it is non-finite or too large."""

    def quantize_component(value: Column) -> Column:
        scaled = value.cast("double") * scale
        return F.when(F.abs(scaled) < 2.0**62, F.floor(scaled))

    return F.transform(vector, quantize_component)


def top_inner_products(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    shard_rows: int = 8_000,
    block_queries: int = 8_000,
) -> DataFrame:
    """Return (query_id, rank, vec_id, score) for each query's top ``k`` rows, or all if fewer.

    Both inputs have ``vec_id`` and an integer ``vector``. A query never matches its own id, and
    ties are broken by the smaller id. Shorter vectors are zero-padded. A row is dropped if its id,
    its vector or any component is null, or if its squared norm would overflow 63 bits. Duplicate
    ids are deduplicated, keeping the lexicographically smallest vector.
    """
    if min(k, shard_rows, block_queries) < 1:
        raise ValueError("k, shard_rows and block_queries must be positive")
    with scratch_tables(corpus.sparkSession) as materialize:
        queries, corpus = materialize(_filter_valid_vectors(queries)), materialize(
            _filter_valid_vectors(corpus)
        )
        num_shards = corpus.count() // shard_rows + 1
        num_blocks = queries.count() // block_queries + 1
        index_rows = corpus.select(
            "*",
            hash_salt("vec_id", num_shards).alias("shard"),
            _explode_range(num_blocks).alias("block"),
        )
        query_rows = queries.select(
            "*",
            _explode_range(num_shards).alias("shard"),
            hash_salt("vec_id", num_blocks).alias("block"),
        )
        search_input = index_rows.withColumn("is_query", F.lit(False)).unionByName(
            query_rows.withColumn("is_query", F.lit(True))
        )
        schema = "query_id long, vec_id long, score long"
        shard_top_k = map_groups(
            search_input, ["shard", "block"], partial(_search_shard, k), schema
        )
        ranked = top_n_per_group(
            shard_top_k, ["query_id"], [F.desc("score"), "vec_id"], k
        )
        return lasting_table(ranked.select("query_id", "rank", "vec_id", "score"))


class ImpactIndex:
    """Inverted index with one posting list segment per (dimension, quantized impact) pair."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        self._ids, self._vectors = ids, vectors
        step = max(-(-np.abs(vectors).max(initial=0) // _IMPACT_LEVELS), 1)
        impacts = np.rint(vectors / step).astype(np.int64)
        # By Cauchy-Schwarz, a score's quantization error is at most this times the query's norm.
        # The second term covers rounding error in the floating-point accumulators.
        self._slack = np.linalg.norm(vectors - impacts * step, axis=1) + 1e-6 * step
        row, dimension = np.nonzero(impacts)
        impact = impacts[row, dimension]
        segment = dimension * (2 * _IMPACT_LEVELS + 1) + impact
        order = np.argsort(segment, kind="stable")
        starts = run_starts(segment[order])
        self._dimensions = dimension[order[starts]]
        self._impacts = impact[order[starts]] * step
        self._sizes = np.diff(starts, append=len(order))
        self._postings = np.fromiter(
            np.split(row[order], starts)[1:], object, len(starts)
        )

    def search(
        self, query: np.ndarray, k: int, own_id: int
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the top-k ids excluding ``own_id``, their exact scores and the skipped posting count."""
        contributions = query[self._dimensions] * self._impacts.astype(float)
        order = np.argsort(-np.abs(contributions))[: np.count_nonzero(contributions)]
        sizes = self._sizes[order]
        stops = np.searchsorted(
            np.cumsum(sizes), np.multiply(_PASS_FRACTIONS, sizes.sum()), "right"
        )
        scores = np.where(self._ids == own_id, -np.inf, 0.0)
        k = min(k, np.count_nonzero(scores == 0))
        error_bounds = self._slack * np.linalg.norm(query)
        candidates, num_scanned = np.empty(0, np.int64), 0
        for stop in stops if k else ():
            self._accumulate(scores, order[num_scanned:stop], contributions)
            num_scanned = stop
            # A row has at most one posting per dimension, so the largest unscanned contribution
            # in each dimension bounds how much its score can still increase.
            max_remaining = np.zeros(len(query))
            np.maximum.at(
                max_remaining,
                self._dimensions[order[num_scanned:]],
                contributions[order[num_scanned:]],
            )
            threshold = self._score_reached_by(k, scores, query)
            candidates = np.flatnonzero(
                scores + error_bounds + max_remaining.sum() >= threshold
            )
            if len(candidates) <= max(k, _RESCORE_FRACTION * len(scores)):
                break
        exact_scores = self._vectors[candidates] @ query
        ids = self._ids[candidates]
        top_k = np.lexsort((ids, -exact_scores))[:k]
        return ids[top_k], exact_scores[top_k], int(sizes[num_scanned:].sum())

    def _accumulate(
        self, scores: np.ndarray, segments: np.ndarray, contributions: np.ndarray
    ) -> None:
        if len(segments):
            rows = np.concatenate(self._postings[segments])
            np.add.at(
                scores, rows, np.repeat(contributions[segments], self._sizes[segments])
            )

    def _score_reached_by(self, k: int, scores: np.ndarray, query: np.ndarray) -> int:
        """Return a lower bound on the k-th best exact score by rescoring the current top rows."""
        top_rows = np.argpartition(-scores, min(4 * k, len(scores) - 1))[: 4 * k]
        return np.sort(self._vectors[top_rows[scores[top_rows] > -np.inf]] @ query)[-k]


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    return (
        df.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<long>"))
        .filter(F.col("vec_id").isNotNull() & (squared_norm < 0.999 * 2.0**63))
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
    )


def _explode_range(count: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))


def _search_shard(k: int, cell: pa.Table) -> Columns:
    lengths = pc.list_value_length(cell["vector"]).to_numpy()
    vectors = np.zeros((len(cell), lengths.max()), np.int64)
    has_value = np.arange(lengths.max()) < lengths[:, None]
    vectors[has_value] = pc.list_flatten(cell["vector"]).to_numpy()
    ids = cell["vec_id"].to_numpy()
    is_query = cell["is_query"].to_numpy()
    index = ImpactIndex(ids[~is_query], vectors[~is_query])
    results = []
    for query_id, query in zip(ids[is_query].tolist(), vectors[is_query]):
        top_ids, scores, _ = index.search(query, k, query_id)
        results += [(query_id, *hit) for hit in zip(top_ids.tolist(), scores.tolist())]
    return rows_to_columns(results, 3)
