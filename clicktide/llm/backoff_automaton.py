"""A smoothed n-gram model represented as a weighted automaton with failure arcs.

A state is a history of fewer than ``order`` tokens. It has an arc for each token that followed it
in training, and a failure arc to the history without its oldest token. The root, the empty history,
has an arc for every token (Allauzen, Mohri and Roark, 2003).

The root uses add-one smoothing. For any other history ``h`` with backoff history ``h'``,

    P(w | h) = (c(hw) + m * P(w | h')) / (c(h) + m),    m = strength * c(h) ** growth.

This is Witten-Bell interpolation with the number of distinct continuations estimated by Heaps' law,
so it only requires n-gram counts. Each state's probabilities sum to one.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd

from clicktide.llm.support.words import Words, extend_hashes

# Sentinels for the end-of-text token and the start-of-text history. No word hashes to these.
_END, _START = np.uint64(1), np.uint64(2)
_ROOT_STATE = 0
_TOKENS_PER_LANE = 128


@dataclass(frozen=True)
class Smoothing:
    """Parameters that weight the lower-order model; see the formula in the module docstring."""

    strength: float = 8.0
    growth: float = 0.75

    def borrowed_mass(self, history_counts: np.ndarray) -> np.ndarray:
        """Return the backoff mass ``m`` for each history count."""
        return self.strength * np.maximum(history_counts, 1) ** self.growth


@dataclass(frozen=True)
class TrainingSize:
    """Total token count and vocabulary size of the training corpus."""

    tokens: int
    vocabulary: int

    def add_one(self, counts: np.ndarray) -> np.ndarray:
        """Return add-one smoothed unigram probabilities, reserving one count for unknown words."""
        return (counts + 1) / (self.tokens + self.vocabulary + 1)


class TokenStream:
    """The concatenated word hashes of a batch of texts, with an end token after each text."""

    def __init__(self, texts: Sequence[bytes]) -> None:
        words = Words(texts)
        self.tokens = np.insert(words.hashes, words.bounds[1:], _END)
        self.bounds = words.bounds + np.arange(len(words.bounds))

    def grams(self, order: int) -> Iterator[np.ndarray]:
        """For each n up to ``order``, yield the hashes of the n-grams ending at each token."""
        hashes = self.tokens
        yield hashes
        for _ in range(order - 1):
            hashes = extend_hashes(self.before(hashes, _START), self.tokens)
            yield hashes

    def before(self, values: np.ndarray, fill_value: int) -> np.ndarray:
        """Lag per-token values by one position, using ``fill_value`` at the start of each text."""
        shifted = np.roll(values, 1)
        shifted[self.bounds[:-1]] = fill_value
        return shifted

    def sum_by_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-token values within each text."""
        return np.add.reduceat(values, self.bounds[:-1])


@dataclass(frozen=True)
class _NgramLevel:
    """The distinct n-grams of one order. As histories they are states, followed by a start state.

    Attributes:
        first_state: State ID of the first n-gram.
        gram_at: Index of the n-gram ending at each token of the stream.
        counts: Training count of each n-gram.
        chances: Conditional probability of each n-gram's last token given its history.
        suffix_states: State ID of each n-gram without its oldest token.
    """

    first_state: int
    gram_at: np.ndarray
    counts: np.ndarray
    chances: np.ndarray
    suffix_states: np.ndarray

    @property
    def start_state(self) -> int:
        return self.first_state + len(self.counts)


class BackoffAutomaton:
    """The subset of a corpus-wide model that is reachable from one token stream.

    ``counts`` holds, for each n-gram order, the training counts of the stream's distinct n-grams
    sorted by hash. Weights are base-10 logarithms.
    """

    def __init__(
        self,
        stream: TokenStream,
        counts: Sequence[np.ndarray],
        training_size: TrainingSize,
        smoothing: Smoothing,
    ) -> None:
        self._stream, self._order = stream, len(counts)
        self._alphabet, self.symbols = np.unique(stream.tokens, return_inverse=True)
        self._texts = counts[0][self.symbols[-1]]
        self._start = sum(len(level) + 1 for level in counts[:-1])
        self._failure_target = np.array([_ROOT_STATE])
        self._failure_weight = np.zeros(1)
        self._new_arcs: list[tuple[np.ndarray, ...]] = []

        level, backoff_start = self._add_root(counts[0], training_size), _ROOT_STATE
        higher_order_hashes = itertools.islice(stream.grams(self._order), 1, None)
        for hashes, ngram_counts in zip(higher_order_hashes, counts[1:]):
            histories = level
            level = self._add_states(
                histories, backoff_start, hashes, ngram_counts, smoothing
            )
            backoff_start = histories.start_state
        keys, self._arc_weight, self._arc_target = map(
            np.concatenate, zip(*self._new_arcs)
        )
        self._new_arcs.clear()
        self._arcs = pd.Index(keys)

    def traverse(self) -> np.ndarray:
        """Return the log-probability of each token in a single left-to-right pass.

        The stream is split into lanes that advance in lockstep. A state depends only on the last
        ``order - 1`` tokens, so each lane starts that many tokens early to reach the correct state.
        """
        warmup = self._order - 1
        num_lanes = -(-len(self.symbols) // _TOKENS_PER_LANE)
        padding = (warmup, num_lanes * _TOKENS_PER_LANE - len(self.symbols))
        symbols = np.pad(self.symbols, padding, constant_values=self.symbols[-1])
        states = np.full(num_lanes, self._start)
        weights = [
            self._step(states, symbols[step::_TOKENS_PER_LANE][:num_lanes])
            for step in range(warmup + _TOKENS_PER_LANE)
        ]
        return np.column_stack(weights[warmup:]).ravel()[: len(self.symbols)]

    def _step(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Advance each lane by one symbol, following failure arcs until an arc matches."""
        weights = np.zeros(len(states))
        pending = np.arange(len(states))
        while len(pending):
            arcs = self._arcs.get_indexer(
                self._arc_key(states[pending], symbols[pending])
            )
            matched = pending[arcs >= 0]
            matched_arcs = arcs[arcs >= 0]
            pending = pending[arcs < 0]
            weights[matched] += self._arc_weight[matched_arcs]
            states[matched] = self._arc_target[matched_arcs]
            weights[pending] += self._failure_weight[states[pending]]
            states[pending] = self._failure_target[states[pending]]
        return weights

    def _add_root(self, counts: np.ndarray, training_size: TrainingSize) -> _NgramLevel:
        roots = np.full(len(counts), _ROOT_STATE)
        symbols = np.arange(len(counts))
        unigrams = _NgramLevel(
            _ROOT_STATE + 1, self.symbols, counts, training_size.add_one(counts), roots
        )
        self._add_arcs(unigrams, symbols, roots, symbols)
        return unigrams

    def _add_states(
        self,
        histories: _NgramLevel,
        backoff_start: int,
        hashes: np.ndarray,
        counts: np.ndarray,
        smoothing: Smoothing,
    ) -> _NgramLevel:
        """Add states for ``histories`` and arcs for the next n-gram level, and return that level."""
        history_counts = np.append(histories.counts, self._texts)
        backoff_mass = smoothing.borrowed_mass(history_counts)
        total_mass = history_counts + backoff_mass
        failure_targets = self._failure_target, histories.suffix_states, [backoff_start]
        self._failure_target = np.concatenate(failure_targets)
        self._failure_weight = np.append(
            self._failure_weight, np.log10(backoff_mass / total_mass)
        )

        _, ngram_ids = np.unique(hashes, return_inverse=True)
        positions = np.empty(len(counts), np.int64)
        positions[ngram_ids] = np.arange(len(ngram_ids))
        history = self._stream.before(histories.gram_at, len(histories.counts))[
            positions
        ]
        suffix = histories.gram_at[positions]
        probs = (
            counts + backoff_mass[history] * histories.chances[suffix]
        ) / total_mass[history]
        offset = histories.first_state
        level = _NgramLevel(
            histories.start_state + 1, ngram_ids, counts, probs, offset + suffix
        )
        observed = np.flatnonzero(counts)
        self._add_arcs(
            level,
            observed,
            offset + history[observed],
            self.symbols[positions[observed]],
        )
        return level

    def _add_arcs(
        self,
        level: _NgramLevel,
        ngram_ids: np.ndarray,
        sources: np.ndarray,
        symbols: np.ndarray,
    ) -> None:
        """Add an arc per n-gram to its longest suffix state, or to the start state at end of text."""
        has_states = level.first_state <= self._start
        targets = (
            level.first_state + ngram_ids
            if has_states
            else level.suffix_states[ngram_ids]
        )
        targets[self._alphabet[symbols] == _END] = self._start
        weights = np.log10(level.chances[ngram_ids])
        self._new_arcs.append(
            (self._arc_key(sources, symbols), weights, targets.astype(np.int32))
        )

    def _arc_key(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        return states * len(self._alphabet) + symbols
