"""Score text quality with k-nearest neighbours over latent semantic analysis (LSA) embeddings.

Each text is represented by term counts in three feature groups: hashed words, character-class
trigrams that capture layout, and word recurrence distances. The counts are TF-IDF weighted and
projected onto the top singular vectors of the labelled examples.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktide.llm.support.arrays import from_binary, to_binary
from clicktide.llm.support.examples import sample_labelled_examples
from clicktide.llm.support.tasks import Batches, map_batches, rebatch, text_bytes
from clicktide.llm.support.words import Words

# Class 0 covers all remaining bytes, including lowercase letters and non-ASCII bytes.
_CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\n\v\f\r",
    ".,;:'\"-()",
    "!?",
    "#$%&*+/<=>@[\\]^_`{|}~",
)
_CLASS_OF_BYTE = bytes(
    sum(
        class_id
        for class_id, chars in enumerate(_CHARACTER_CLASSES, 1)
        if chr(byte) in chars
    )
    for byte in range(256)
)
_WORD_TERMS = 512
_LAYOUT_TERMS = 8**3
_RECURRENCE_TERMS = 8
_NUM_TERMS = _WORD_TERMS + _LAYOUT_TERMS + _RECURRENCE_TERMS
_TERM_GROUPS = np.split(
    np.arange(_NUM_TERMS), [_WORD_TERMS, _WORD_TERMS + _LAYOUT_TERMS]
)

_BLOCK_ROWS = 128
# Votes are weighted by similarity to this power, so a few close texts outweigh many distant ones.
_VOTE_SHARPNESS = 8


@dataclass(frozen=True)
class QualityModel:
    """Model state broadcast to executors. Its size depends on the example and dimension counts.

    Attributes:
        rarity: The inverse document frequency of each term.
        basis: The projection matrix, of shape (terms, latent dimensions).
        examples: The unit-length embeddings of the labelled texts.
    """

    rarity: np.ndarray
    basis: np.ndarray
    examples: np.ndarray
    labels: np.ndarray

    def embed(self, texts: list[bytes]) -> np.ndarray:
        """Return unit-length embeddings, or the zero vector for a text with no words."""
        return _normalize_rows(
            _apply_tf_idf(_count_terms(texts), self.rarity) @ self.basis
        )

    def vote(self, texts: list[bytes], neighbours: int) -> np.ndarray:
        """Return the weighted mean label of each text's nearest neighbours, including ties."""
        if not len(self.labels):
            return np.full(len(texts), 0.5)
        similarities = self.embed(texts) @ self.examples.T
        kth = max(len(self.labels) - neighbours, 0)
        thresholds = np.partition(similarities, kth, axis=1)[:, [kth]]
        text_idx, example_idx = np.nonzero(
            similarities > np.maximum(thresholds - 1e-12, 0)
        )
        weights = similarities[text_idx, example_idx] ** _VOTE_SHARPNESS
        positive_weights = np.bincount(
            text_idx, weights * self.labels[example_idx], len(texts)
        )
        return positive_weights / np.maximum(
            np.bincount(text_idx, weights, len(texts)), 1e-300
        )


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = 8_000, dimensions: int = 32
) -> QualityModel:
    """Fit a model on at most ``max_examples`` texts, given (doc_id, label) rows labelled 0 or 1.

    Document frequencies are computed over all documents, including unlabelled ones.
    """
    idf = _compute_idf(docs)
    examples = sample_labelled_examples(docs, labels, max_examples)
    term_counts = map_batches(
        examples, _vectorize_examples, "counts binary, label double"
    )
    # Only duplicate ids can push the sample over the limit. Sorting makes the fit deterministic.
    table = (
        term_counts.orderBy(F.xxhash64("counts"), "label").limit(max_examples).toArrow()
    )
    tf_idf = _apply_tf_idf(
        from_binary(table["counts"], np.int32)[0].reshape(-1, _NUM_TERMS), idf
    )
    _, eigenvectors = np.linalg.eigh(tf_idf.T @ tf_idf)
    basis = eigenvectors[
        :, _NUM_TERMS - min(dimensions, len(table), _NUM_TERMS) :
    ].copy()
    return QualityModel(
        idf, basis, _normalize_rows(tf_idf @ basis), table["label"].to_numpy()
    )


def score_quality(
    docs: DataFrame, model: QualityModel, neighbours: int = 15
) -> DataFrame:
    """Return (doc_id, score) for every row, including duplicates and rows with a null id.

    Each row is scored independently on its full text. A null or blank text has no neighbours and
    scores 0. A model with no examples scores every row 0.5.
    """
    if neighbours < 1:
        raise ValueError("neighbours must be positive")
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_batches(batches: Batches):
        for block in _iter_blocks(batches):
            yield block["doc_id"], broadcast_model.value.vote(
                block["text"].to_pylist(), neighbours
            )

    return map_batches(
        docs.select("doc_id", text_bytes()), score_batches, "doc_id long, score double"
    )


def _compute_idf(docs: DataFrame) -> np.ndarray:
    def count_doc_freqs(batches: Batches):
        num_docs = 0
        doc_freqs = np.zeros(_NUM_TERMS, np.int64)
        for block in _iter_blocks(batches):
            num_docs += len(block)
            doc_freqs += np.count_nonzero(
                _count_terms(block["text"].to_pylist()), axis=0
            )
        yield np.arange(_NUM_TERMS), doc_freqs, np.full(_NUM_TERMS, num_docs)

    partial_counts = map_batches(
        docs.select(text_bytes()),
        count_doc_freqs,
        "term long, holders long, texts long",
    )
    idf = 1 + F.log((1 + F.sum("texts")) / (1 + F.sum("holders")))
    idf_by_term = dict(partial_counts.groupBy("term").agg(idf).collect())
    return np.array([idf_by_term.get(term, 1.0) for term in range(_NUM_TERMS)])


def _vectorize_examples(batches: Batches):
    for block in _iter_blocks(batches):
        counts = _count_terms(block["text"].to_pylist())
        yield to_binary(counts, np.arange(len(block) + 1) * _NUM_TERMS), block["label"]


def _iter_blocks(batches: Batches):
    for batch in rebatch(batches):
        for start in range(0, len(batch), _BLOCK_ROWS):
            yield batch.slice(start, _BLOCK_ROWS)


def _count_terms(texts: list[bytes]) -> np.ndarray:
    counts = np.zeros((len(texts), _NUM_TERMS), np.int32)
    for row, text, word_hashes in zip(counts, texts, Words(texts).by_text()):
        if len(word_hashes):
            terms = (
                (word_hashes % _WORD_TERMS).view(np.int64),
                _layout(text),
                _recurrence_distance_buckets(word_hashes),
            )
            for group, term_ids in zip(_TERM_GROUPS, terms):
                row[group] = np.bincount(term_ids, minlength=len(group))
    return counts


def _layout(text: bytes) -> np.ndarray:
    padded = b"\n" + text + b"\n"
    classes = np.frombuffer(padded.translate(_CLASS_OF_BYTE), np.uint8).astype(
        np.uint16
    )
    return classes[:-2] * 64 + classes[1:-1] * 8 + classes[2:]


def _recurrence_distance_buckets(word_hashes: np.ndarray) -> np.ndarray:
    """Bucket each word by the bit length of the distance to its previous occurrence (0 if none)."""
    positions = np.argsort(word_hashes, kind="stable")
    distances = np.diff(positions) * (np.diff(word_hashes[positions]) == 0)
    return np.minimum(np.frexp(np.append(distances, 0))[1], _RECURRENCE_TERMS - 1)


def _apply_tf_idf(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Apply square-root TF times IDF, normalizing each feature group so all have equal weight."""
    return np.hstack(
        [
            _normalize_rows(np.sqrt(counts[:, group]) * idf[group])
            for group in _TERM_GROUPS
        ]
    )


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-12)
