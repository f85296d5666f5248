"""Score texts with an unpruned n-gram language model trained on the corpus itself.

The model grows with the corpus, so it is never collected on one node. Each chunk of texts fetches
the counts of its own n-grams, builds only the reachable states and arcs, and traverses them.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktide.llm.backoff_automaton import (
    BackoffAutomaton,
    Smoothing,
    TokenStream,
    TrainingSize,
)
from clicktide.llm.support.counting import CHUNK_BYTES, ChunkedCorpus
from clicktide.llm.support.scratch import lasting_table, scratch_tables
from clicktide.llm.support.tasks import Columns, text_bytes

_SCORES_SCHEMA = "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"


def score_texts(
    docs: DataFrame,
    train_filter: Column,
    order: int = 3,
    smoothing: Smoothing = Smoothing(),
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Score every row with a model trained on the rows where ``train_filter`` is true.

    Texts are split on ASCII whitespace, lowercased (A to Z only) and terminated with an end token.
    A null or empty text has only the end token. Duplicate rows and rows with a null id are trained
    on and scored like any other. If the training set is empty, every score is 0.

    Returns:
        One row per input row, with its ``doc_id``, token count (``n_tokens``), in-vocabulary token
        count (``n_known``), the training set size (``train_tokens``), and its log10 probability
        under an add-one smoothed unigram model (``base_score``) and the full model (``score``).
    """
    if order < 1:
        raise ValueError("order must be positive")
    texts = docs.select(
        "doc_id", text_bytes(), train_filter.eqNullSafe(True).alias("trains")
    )
    with scratch_tables(docs.sparkSession) as materialize:
        corpus = ChunkedCorpus(texts, materialize, chunk_bytes)
        counts = [
            corpus.count(partial(_count_ngrams, length))
            for length in range(1, order + 1)
        ]
        num_tokens, vocab_size = (
            counts[0].agg(F.sum("n_counted"), F.sum("n_keys")).first()
        )
        score_fn = partial(
            _score_chunk, TrainingSize(num_tokens or 0, vocab_size or 0), smoothing
        )
        return lasting_table(corpus.map_with_totals(counts, score_fn, _SCORES_SCHEMA))


def _count_ngrams(length: int, rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Count n-grams in training rows only, but emit every n-gram so that its total is fetched."""
    stream = TokenStream(rows["text"].to_pylist())
    *_, ngrams = stream.grams(length)
    keys, counts = np.unique(ngrams, return_counts=True)
    is_train = np.repeat(
        rows["trains"].to_numpy(zero_copy_only=False), np.diff(stream.bounds)
    )
    held_out_keys, held_out_counts = np.unique(ngrams[~is_train], return_counts=True)
    counts[keys.searchsorted(held_out_keys)] -= held_out_counts
    return keys, counts


def _score_chunk(
    size: TrainingSize,
    smoothing: Smoothing,
    rows: pa.RecordBatch,
    counts: list[np.ndarray],
) -> Columns:
    stream = TokenStream(rows["text"].to_pylist())
    automaton = BackoffAutomaton(stream, counts, size, smoothing)
    token_counts = counts[0][automaton.symbols]
    return (
        rows["doc_id"],
        np.diff(stream.bounds),
        stream.sum_by_text(np.sign(token_counts)),
        np.full(len(rows), size.tokens),
        stream.sum_by_text(np.log10(size.add_one(token_counts))),
        stream.sum_by_text(automaton.traverse()),
    )
