"""Toxicity scoring by weighted lexicon term density, using Aho-Corasick on normalized text."""

from __future__ import annotations

import itertools
import math
from collections import defaultdict
from collections.abc import Iterable, Mapping

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.llm.folding import fold_words
from clicktide.llm.support.examples import (
    sample_labelled_examples,
    drop_near_duplicates,
)
from clicktide.llm.support.scratch import scratch_tables
from clicktide.llm.support.tasks import (
    Batches,
    map_batches,
    rebatch,
    ship_library,
    text_bytes,
)

# Benign phrases that contain a potentially offensive word.
ALLOWLIST_PHRASES = (
    "circus clown*",
    "clown fish",
    "dumb luck",
    "fool proof",
    "garbage collect*",
    "guinea pig*",
    "idiot proof",
    "pond scum",
    "soap scum",
    "trash bag*",
    "trash bin*",
    "trash can",
    "trash cans",
)

# The density at which a text scores 0.5, and a smoothing term added to every word count so that
# a single match does not dominate a very short text.
_HALF_SCORE_DENSITY = 0.01
_LENGTH_PADDING = 100

_STEM_LENGTHS = (5, 6, 7)
# Each occurrence of a term in a text is one vote, up to _MAX_VOTES, and is discounted if the term's
# density per vote is below this value.
_DENSITY_PER_VOTE = 0.004
_MAX_VOTES = 2
# Votes are rounded to binary fractions so that floating-point sums are order-independent.
_VOTE_RESOLUTION = 1024
_MIN_WEIGHT = 0.4
# Minimum log-likelihood ratio against the null hypothesis that a term is no more toxic than average.
_MIN_EVIDENCE = 8.0
_PRIOR_TEXTS = 2
_ALL_TEXTS_KEY = ""
_VOTE_BATCH_BYTES = 8 << 20


class Lexicon:
    """Weighted terms and allowlisted phrases compiled into a single automaton.

    A term is one or more whole words; a ``*`` wildcard at either end lets it match part of a longer
    word. If several terms match at the same position, only the highest weight counts. Matches
    inside an allowlisted phrase are ignored.
    """

    def __init__(
        self, weights: Mapping[str, float], allowlist: Iterable[str] = ALLOWLIST_PHRASES
    ) -> None:
        if not all(0 <= weight < math.inf for weight in weights.values()):
            raise ValueError("weights must be finite and not negative")
        self._automaton = ahocorasick.Automaton()
        # Entries that normalize to the same pattern overwrite each other, so an allowlisted phrase
        # takes precedence, followed by the highest weight.
        sorted_terms = sorted(weights.items(), key=lambda entry: entry[1])
        for term, weight in [*sorted_terms, *((phrase, None) for phrase in allowlist)]:
            if normalized := " ".join(fold_words(term)):
                pattern = " " * (term[0] != "*") + normalized + " " * (term[-1] != "*")
                self._automaton.add_word(pattern, (len(pattern), weight))
        self._automaton.make_automaton()

    def rate(self, text: str) -> tuple[float, int, int]:
        """Return the text's toxicity score (0 to 1), match count and word count."""
        words = fold_words(text)
        match_weights = (
            self._matches(f" {' '.join(words)} ") if len(self._automaton) else []
        )
        density = sum(match_weights) / (len(words) + _LENGTH_PADDING)
        return density / (density + _HALF_SCORE_DENSITY), len(match_weights), len(words)

    def _matches(self, normalized_text: str) -> list[float]:
        matches, allowlist_ends = [], {}
        for end, (length, weight) in self._automaton.iter(normalized_text):
            if weight is None:
                allowlist_ends.update(dict.fromkeys(range(end - length, end), end))
            else:
                matches.append((weight, end - length, end))
        valid_matches = (
            match
            for match in sorted(matches)
            if allowlist_ends.get(match[1], -1) < match[2]
        )
        return list({start: weight for weight, start, _ in valid_matches}.values())


def learn_term_weights(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 100_000,
    max_terms: int = 2_000,
) -> dict[str, float]:
    """Learn weights for the words and stems that best predict label 1 in the (doc_id, label) rows.

    A weight measures how far the term raises the probability of toxicity from the prior towards 1.
    Each text contributes according to the term's density in it, so a long text's label has little
    effect on a word that it rarely uses.

    The lexicon is fitted on at most ``max_examples`` texts, with near-duplicates removed. The
    result is empty unless both classes are present.
    """
    toxic, clean = F.col("toxic"), F.col("clean")
    with scratch_tables(docs.sparkSession) as materialize:
        examples_df = drop_near_duplicates(
            materialize(sample_labelled_examples(docs, labels, max_examples))
        )
        votes_df = map_batches(
            examples_df, _count_term_votes, "term string, toxic double, clean double"
        )
        terms_df = materialize(
            votes_df.groupBy("term")
            .agg(F.sum(toxic).alias("toxic"), F.sum(clean).alias("clean"))
            .where((toxic > clean) | (F.col("term") == _ALL_TEXTS_KEY))
        )
        class_counts = terms_df.where(F.col("term") == _ALL_TEXTS_KEY).first()
        if not (class_counts and class_counts.toxic and class_counts.clean):
            return {}
        prior = class_counts.toxic / (class_counts.toxic + class_counts.clean)
        posterior = (toxic + _PRIOR_TEXTS * prior) / (toxic + clean + _PRIOR_TEXTS)
        weight = (posterior - prior) / (1 - prior)
        evidence = toxic * F.log(posterior / prior) + clean * F.log(
            (1 - posterior) / (1 - prior)
        )
        significant_df = terms_df.where(
            (weight >= _MIN_WEIGHT) & (evidence >= _MIN_EVIDENCE)
        )
        top_terms_df = significant_df.orderBy(evidence.desc(), "term").limit(max_terms)
        return dict(top_terms_df.select("term", weight).collect())


def toxicity_column(
    spark: SparkSession, lexicon: Lexicon, column: str = "text"
) -> Column:
    """Score a text column as a (score, n_matches, n_words) struct. Null and empty texts score 0."""
    ship_library(spark)
    broadcast_lexicon = spark.sparkContext.broadcast(lexicon)
    result_type = pa.struct(
        {"score": pa.float64(), "n_matches": pa.int64(), "n_words": pa.int64()}
    )

    @F.arrow_udf("score double, n_matches long, n_words long")
    def rate(texts: pa.Array) -> pa.Array:
        decoded = (text.as_py().decode(errors="replace") for text in texts)
        return pa.array(map(broadcast_lexicon.value.rate, decoded), result_type)

    return rate(text_bytes(column))


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return (doc_id, score, n_matches, n_words) for every row, without a shuffle.

    Rows with duplicate or null ids are kept.
    """
    rating = toxicity_column(docs.sparkSession, lexicon).alias("rating")
    return docs.select("doc_id", rating).select("doc_id", "rating.*")


def _count_term_votes(batches: Batches):
    """Yield each term's toxic and clean votes, along with the number of texts in each class."""
    for batch in rebatch(batches, _VOTE_BATCH_BYTES):
        vocabulary, word_ids, lengths = _index_words(batch["text"].to_pylist())
        text_ids = np.repeat(np.arange(len(lengths)), lengths)
        is_toxic = batch["label"].to_numpy() >= 0.5
        class_masks = is_toxic, ~is_toxic
        yield [_ALL_TEXTS_KEY], *([float(mask.sum())] for mask in class_masks)
        stems = (
            [w[:n] + "*" if len(w) >= n else None for w in vocabulary]
            for n in _STEM_LENGTHS
        )
        for word_forms in (vocabulary, *stems):
            word_to_term, terms = pd.factorize(np.array(word_forms, object))
            term_ids = word_to_term[word_ids]
            pairs, counts = np.unique(
                (term_ids * len(lengths) + text_ids)[term_ids >= 0], return_counts=True
            )
            pair_terms, pair_texts = np.divmod(pairs, len(lengths))
            votes = _compute_votes(counts, lengths[pair_texts])
            if len(terms):
                yield terms.tolist(), *(
                    np.bincount(pair_terms, votes * mask[pair_texts])
                    for mask in class_masks
                )


def _index_words(texts: list[bytes]) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Return the normalized vocabulary, the concatenated word ids and each text's word count."""
    word_to_id = defaultdict(itertools.count().__next__)
    normalized = (fold_words(text.decode(errors="replace")) for text in texts)
    ids_per_text = [
        np.fromiter(map(word_to_id.__getitem__, words), np.int64)
        for words in normalized
    ]
    return (
        list(word_to_id),
        np.concatenate(ids_per_text),
        np.array([len(ids) for ids in ids_per_text]),
    )


def _compute_votes(term_counts: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    density_cap = term_counts / (n_words + _LENGTH_PADDING) / _DENSITY_PER_VOTE
    votes = np.minimum(np.minimum(term_counts, _MAX_VOTES), density_cap)
    return np.round(votes * _VOTE_RESOLUTION) / _VOTE_RESOLUTION
