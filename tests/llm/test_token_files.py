"""Lossless round-trip tests for the range coder and token files."""

from __future__ import annotations

import random
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from clicktide.llm import range_coder
from clicktide.llm.support.tokenizing import DocumentEncoder, get_vocabulary_path
from clicktide.llm.token_files import read_token_files, write_token_files
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    reference_token_ids,
    random_text,
)
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def encoder(spark):
    return DocumentEncoder(spark, get_vocabulary_path("word_bpe_49k.json"), end_id=1)


def bits_per_id(ids):
    ids = np.asarray(ids, np.uint32)
    encoded = range_coder.encode(ids)
    assert np.array_equal(range_coder.decode(encoded), ids)
    return 8 * len(encoded) / len(ids)


@settings(deadline=None, database=None, max_examples=40)
@given(
    st.lists(st.integers(0, range_coder.MAX_TOKEN_ID), min_size=1, max_size=40),
    st.integers(1, 60),
)
def test_arbitrary_token_ids_round_trip(pattern, repeats):
    bits_per_id(pattern * repeats)


def test_each_context_order_improves_compression():
    rng = np.random.default_rng(1)
    assert bits_per_id(rng.integers(0, 256, 300_000)) < 8.3
    assert bits_per_id(rng.geometric(0.5, 300_000)) < 2.3
    assert bits_per_id(np.tile(rng.permutation(1_000), 300)) < 0.5
    # In this cycle an order-1 context predicts the next ID poorly, but order 2 nearly determines it.
    assert bits_per_id(np.tile(rng.integers(0, 100, 1_001), 300)) < 1.5


def test_full_alphabet_round_trips_and_out_of_range_ids_are_rejected():
    bits_per_id(np.random.default_rng(2).permutation(range_coder.MAX_TOKEN_ID + 1))
    with pytest.raises(ValueError):
        range_coder.encode(np.array([range_coder.MAX_TOKEN_ID + 1]))


def test_documents_round_trip_in_doc_id_order(spark, output, encoder):
    rng = random.Random(3)
    texts = (
        [random_text(rng, rng.randrange(60)) for _ in range(80)]
        + EDGE_CASE_TEXTS
        + [random_text(rng, 9_000)]
    )
    rows = list(zip(rng.sample(range(-100, 100), len(texts)), texts))
    rows += [(500, "b"), (500, "a c"), (500, "b")]
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    docs = documents(session, [*rows, (None, "no id")])
    write_token_files(docs, encoder, output, block_ids=3_000)

    expected, start = [], 0
    for doc_id, text in sorted(rows):
        ids = np.array(reference_token_ids(text), "<u4")
        expected.append((doc_id, start, ids.tobytes()))
        start += len(ids)
    assert len(list(Path(output.path).glob("*.ids"))) > 4
    assert_same_rows(read_token_files(output), expected)


@pytest.mark.parametrize("kept", [8, 30, None])
def test_truncated_or_corrupt_file_fails_the_job(spark, output, encoder, kept):
    write_token_files(documents(spark, [(1, "some words")]), encoder, output)
    (file,) = Path(output.path).glob("*.ids")
    content = file.read_bytes()
    file.write_bytes(
        content[:kept] if kept else content[:-1] + bytes([content[-1] ^ 1])
    )
    with pytest.raises(PythonException, match="DamagedTokenFile"):
        read_token_files(output).collect()


def test_handles_empty_input(spark, output, encoder):
    write_token_files(documents(spark, []), encoder, output)
    assert read_token_files(output).isEmpty()
