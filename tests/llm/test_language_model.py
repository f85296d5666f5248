"""Tests for the n-gram automaton's scores against the smoothing formula applied to raw counts."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from clicktide.llm.language_model import score_texts
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, reference_words, random_text
from tests.support import assert_same_rows

START, END = " start", " end"


class ReferenceModel:
    def __init__(self, texts, order):
        self.order = order
        self.grams = Counter(
            ngram[n:] for text in texts for ngram in self.of(text) for n in range(order)
        )
        self.histories = Counter(ngram[:-1] for ngram in self.grams.elements())
        self.vocabulary = [ngram[0] for ngram in self.grams if len(ngram) == 1]

    def of(self, text):
        tokens = [*[START] * (self.order - 1), *reference_words(text), END]
        return list(zip(*(tokens[n:] for n in range(self.order))))

    def chance(self, ngram):
        history_count = self.histories[ngram[:-1]]
        if len(ngram) == 1:
            return (self.grams[ngram] + 1) / (history_count + len(self.vocabulary) + 1)
        backoff_weight = 8 * max(history_count, 1) ** 0.75
        return (self.grams[ngram] + backoff_weight * self.chance(ngram[1:])) / (
            history_count + backoff_weight
        )

    def figures(self, text):
        ngrams = self.of(text)
        return (
            len(ngrams),
            sum(ngram[-1:] in self.grams for ngram in ngrams),
            self.histories[()],
            sum(math.log10(self.chance(ngram[-1:])) for ngram in ngrams),
            sum(math.log10(self.chance(ngram)) for ngram in ngrams),
        )


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    phrases = [random_text(rng, 4, vocabulary=300) for _ in range(40)]
    generated = [
        " ".join(rng.choices(phrases, k=rng.randrange(12))) for _ in range(150)
    ]
    return [
        *generated,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *[generated[1].upper()] * 30,
        random_text(rng, 20_000),
    ]


@pytest.mark.parametrize("order", [1, 2, 3, 4])
def test_scores_match_reference_model_on_chunked_corpus(spark, texts, order):
    model = ReferenceModel([text for n, text in enumerate(texts) if n % 5], order)
    docs = documents(spark, enumerate(texts))
    rows = score_texts(
        docs, F.col("doc_id") % 5 != 0, order, chunk_bytes=4_000
    ).collect()
    assert sorted(row[0] for row in rows) == list(range(len(texts)))
    for doc_id, *metrics in rows:
        assert metrics == pytest.approx(model.figures(texts[doc_id]), rel=1e-9)


def test_probabilities_sum_to_one_for_each_history(texts):
    model = ReferenceModel(texts[:150], 3)
    for history in [
        (START, START),
        ("unseen", "too"),
        *(ngram[:2] for ngram in model.of(texts[1])),
    ]:
        probabilities = [
            model.chance((*history, token)) for token in [*model.vocabulary, "unknown"]
        ]
        assert sum(probabilities) == pytest.approx(1)


def test_model_outperforms_unigram_baseline_on_held_out_texts(spark, texts):
    scores = score_texts(
        documents(spark, enumerate(texts[:150])), F.col("doc_id") >= 30
    )
    base_score, model_score = (
        scores.filter("doc_id < 30").agg(F.sum("base_score"), F.sum("score")).first()
    )
    assert model_score > 0.7 * base_score


def test_handles_duplicate_rows_null_ids_and_empty_training_set(spark):
    docs = documents(spark, [(1, "a"), (1, "a"), (None, "a b")])
    counts = score_texts(docs, F.col("doc_id") > 0).drop("base_score", "score")
    assert_same_rows(counts, [(1, 2, 2, 4), (1, 2, 2, 4), (None, 3, 2, 4)])
    assert_same_rows(
        score_texts(docs, F.lit(False)).select("n_known", "score"), [(0, 0.0)] * 3
    )
    assert score_texts(documents(spark, []), F.lit(True)).isEmpty()
