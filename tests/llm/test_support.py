"""Tests for word hashing, tokenization, batching, example sampling and scratch tables."""

from __future__ import annotations

import random
from pathlib import Path
from urllib.parse import urlsplit

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from clicktide.llm.support.examples import sample_labelled_examples
from clicktide.llm.support.scratch import lasting_table, scratch_tables
from clicktide.llm.support.tasks import rebatch
from clicktide.llm.support.tokenizing import DocumentEncoder, get_vocabulary_path
from clicktide.llm.support.word_ids import WordTokenCache, supports_word_cache
from clicktide.llm.support.words import Words
from tests.llm.corpora import (
    LABELS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    reference_token_ids,
    reference_words,
    random_text,
)
from tests.support import assert_same_rows, make_df

FRAGMENTS = [
    *"aAbÉé' \n\t\v\x00\x01\x1c\u00a0\u0301Σς1.,İ秋😀",
    "'s",
    "abcdefgh",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), min_size=1
)


@settings(deadline=None, database=None)
@given(TEXTS)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    words = Words([text.encode() for text in texts])
    expected = [reference_words(text) for text in texts]
    assert [len(hashes) for hashes in words.by_text()] == [
        len(text_words) for text_words in expected
    ]
    all_words = [word for text_words in expected for word in text_words]
    assert (
        len(set(zip(all_words, words.hashes)))
        == len(set(all_words))
        == len(set(words.hashes))
    )


@pytest.mark.parametrize("vocabulary", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer(spark, vocabulary):
    encoder = DocumentEncoder(spark, get_vocabulary_path(vocabulary), end_id=1)

    @settings(deadline=None, database=None, max_examples=300)
    @given(TEXTS)
    def check_token_ids(texts):
        ids, offsets = encoder.encode([text.encode() for text in texts])
        ids_per_text = [
            ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])
        ]
        assert ids.dtype == "<u4" and ids_per_text == [
            reference_token_ids(text, vocabulary) for text in texts
        ]

    check_token_ids()


def test_word_cache_matches_tokenizer_for_latin_characters_and_on_overflow():
    tokenizer = Tokenizer.from_file(get_vocabulary_path("word_bpe_49k.json"))
    rng = random.Random(1)
    assert supports_word_cache(tokenizer)
    cache = WordTokenCache(tokenizer, slots=16, room=300)
    latin_chars = [*map(chr, range(0x250)), *"  .,!" * 100]
    texts = [random_text(rng, 100) for _ in range(20)] + [
        "".join(rng.choices(latin_chars, k=200_000))
    ]
    for text in texts + EDGE_CASE_TEXTS[1:]:
        assert (
            cache.encode([text.encode()])[0].tolist() == reference_token_ids(text)[:-1]
        )


def test_rebatch_preserves_row_order_and_bounds_batch_size():
    texts = [bytes(size) for size in (0, 5_000, 10, 10, 900, 0, 0, 300, 300, 300)]
    batches = pa.table({"text": texts}).to_batches(max_chunksize=3)
    resized_batches = [batch["text"].to_pylist() for batch in rebatch(batches, 1_000)]
    assert [text for batch in resized_batches for text in batch] == texts
    assert all(sum(map(len, batch[:-1])) < 1_000 for batch in resized_batches)


def test_example_sample_is_bounded_deterministic_and_deduplicated(spark):
    docs = documents(spark, [(n, f"text {n // 2}") for n in range(400)])
    labels = make_df(
        spark, [(n, n % 2) for n in range(400)] + [(None, 1), (1, None)], LABELS_SCHEMA
    )
    sample_df = sample_labelled_examples(docs, labels, 30)
    assert 20 <= sample_df.count() <= 30
    assert_same_rows(
        sample_df,
        sample_labelled_examples(docs.repartition(5), labels.repartition(4), 30),
    )
    assert_same_rows(
        sample_labelled_examples(docs, labels, 400).select("label"), [(0.5,)] * 200
    )


def test_scratch_tables_are_deleted_on_exit_and_results_persist(spark):
    with scratch_tables(spark) as materialize:
        scratch_df = materialize(spark.range(5))
        files = [Path(urlsplit(file).path) for file in scratch_df.inputFiles()]
        result = lasting_table(scratch_df)
        assert files and all(file.exists() for file in files)
    assert not any(file.exists() for file in files)
    assert result.count() == 5
