"""Tests for top-k inner product search against a brute-force reference."""

from __future__ import annotations

import math
import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clicktide.llm.impact_search import ImpactIndex, quantize_vector, top_inner_products
from tests.support import assert_same_rows

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def expected_top_k(query_id, query, rows, k):
    scores = [
        (-sum(a * b for a, b in zip(query, vector)), vec_id)
        for vec_id, vector in rows
        if vec_id != query_id
    ]
    return [
        (query_id, rank, vec_id, -score)
        for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
    ]


@settings(deadline=None, database=None, max_examples=300)
@given(st.integers(0, 10**6), st.sampled_from([0, 1, 40, 10**8]), st.integers(0, 300))
def test_index_search_is_exact_across_scales_and_ties(seed, scale, count):
    vectors = np.random.default_rng(seed).integers(-scale, scale + 1, (count + 1, 9))
    ids, scores, _ = ImpactIndex(np.arange(count), vectors[1:]).search(
        vectors[0], 5, own_id=2
    )
    expected = expected_top_k(
        2, vectors[0].tolist(), enumerate(vectors[1:].tolist()), 5
    )
    assert list(zip(ids, scores)) == [row[2:] for row in expected]


def test_search_terminates_early():
    vectors = np.random.default_rng(1).normal(0, 32, (8_000, 64)).astype(np.int64)
    *_, n_skipped = ImpactIndex(np.arange(len(vectors)), vectors).search(
        vectors[0], 5, own_id=0
    )
    assert n_skipped > 0.15 * vectors.size


def test_merged_shard_and_block_results_match_brute_force(spark):
    rng = random.Random(2)
    rows = [(n, [rng.randint(-90, 90) for _ in range(12)]) for n in range(-20, 300)]
    rows += [(n, rows[0][1]) for n in range(300, 450)] + [
        (450, []),
        (460, [0] * 12),
        (470, [900]),
    ]
    queries = [row for row in rows if row[0] % 10 == 0]
    invalid_rows = [
        (500, None),
        (510, [1, None]),
        (None, [99] * 12),
        (520, [2**62] * 12),
    ]
    vectors_df = spark.createDataFrame(
        rows + rows[:9] + invalid_rows, VECTORS_SCHEMA
    ).withColumn("shard", F.lit(1))
    result = top_inner_products(
        vectors_df.filter("vec_id % 10 = 0"), vectors_df, 5, 100, 20
    )
    assert_same_rows(
        result, [hit for query in queries for hit in expected_top_k(*query, rows, 5)]
    )


def test_handles_fewer_than_k_rows_and_empty_inputs(spark):
    small_df, empty_df = (
        spark.createDataFrame(rows, VECTORS_SCHEMA)
        for rows in ([(1, [2]), (2, [-3])], [])
    )
    assert_same_rows(
        top_inner_products(small_df, small_df, 5), [(1, 1, 2, -6), (2, 1, 1, -6)]
    )
    assert (
        top_inner_products(small_df, empty_df, 5).isEmpty()
        and top_inner_products(empty_df, small_df, 5).isEmpty()
    )


def test_quantization_floors_components_and_nulls_non_finite_values(spark):
    df = spark.createDataFrame(
        [([0.5, -0.001, math.nan, -math.inf, None],)], "v array<float>"
    )
    assert df.select(quantize_vector(F.col("v"), 256)).first()[0] == [
        128,
        -1,
        None,
        None,
        None,
    ]
