"""An adaptive range coder for token ids that mixes order-0, order-1 and order-2 context models.

Arithmetic coding is sequential, and one Python iteration per id would be far too slow. Each block
is therefore split into lanes of consecutive ids. Every lane has its own coder state, and all lanes
advance in lockstep as NumPy vectors, sharing one model that is updated after every step. Integer
arithmetic keeps decoding deterministic across machines.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

from clicktide.llm.support.arrays import lengths_to_bounds

MAX_TOKEN_ID = (1 << 21) - 1

# Prime, so texts with a round length do not put all lanes in phase with no history to learn from.
_TOKENS_PER_LANE = 499
_WEIGHT_BITS = 8
_ORDER_2_BITS = 18
# The range stays below 2**63. Below 2**31, the coder renormalizes by shifting out a 32-bit word.
_FULL_RANGE = (1 << 63) - 1
_MIN_RANGE = 1 << 31
_HEADER = struct.Struct("<II")


def encode(ids: np.ndarray) -> bytes:
    """Compress a non-empty array of ids, initializing the model from only the set of ids used."""
    if ids.max() > MAX_TOKEN_ID:
        raise ValueError(f"token ids above {MAX_TOKEN_ID} are not supported")
    is_present = np.zeros(int(ids.max()) + 1, bool)
    is_present[ids] = True
    num_lanes, num_steps = _lane_shape(len(ids))
    symbols = np.zeros(num_lanes * num_steps, np.int32)
    symbols[: len(ids)] = (np.cumsum(is_present, dtype=np.int32) - 1).take(ids)
    model = _Mixer(int(is_present.sum()), num_lanes)
    encoder = _Encoder(num_lanes)
    for step_symbols in np.ascontiguousarray(symbols.reshape(num_lanes, num_steps).T):
        encoder.narrow(*model.observe(step_symbols), model.total_bits)
    lengths, words = encoder.finish()
    alphabet = zlib.compress(np.packbits(is_present).tobytes())
    return (
        _HEADER.pack(len(ids), len(alphabet))
        + alphabet
        + lengths.tobytes()
        + words.tobytes()
    )


def decode(data: bytes) -> np.ndarray:
    """Decompress the output of :func:`encode` into the original ids."""
    num_tokens, alphabet_bytes = _HEADER.unpack_from(data)
    num_lanes, num_steps = _lane_shape(num_tokens)
    start = _HEADER.size + alphabet_bytes
    is_present = np.unpackbits(
        np.frombuffer(zlib.decompress(data[_HEADER.size : start]), np.uint8)
    )
    alphabet = np.flatnonzero(is_present).astype("<u4")
    lengths = np.frombuffer(data, "<u2", num_lanes, start)
    decoder = _Decoder(
        lengths, np.frombuffer(data, "<u4", offset=start + lengths.nbytes)
    )
    model = _Mixer(len(alphabet), num_lanes)
    ids = np.empty((num_steps, num_lanes), alphabet.dtype)
    for step in range(num_steps):
        step_symbols = model.symbols_at(decoder.targets(model.total_bits))
        decoder.narrow(*model.observe(step_symbols))
        ids[step] = alphabet.take(step_symbols)
    return ids.T.ravel()[:num_tokens]


def _lane_shape(num_tokens: int) -> tuple[int, int]:
    num_lanes = -(-num_tokens // _TOKENS_PER_LANE)
    return num_lanes, -(-num_tokens // num_lanes)


class _Predictor:
    """Predicts a symbol per context by running majority vote, with a confidence of 0 to 3."""

    def __init__(self, num_contexts: int) -> None:
        self._table = np.zeros(num_contexts, np.int32)

    def look_up(self, contexts: np.ndarray) -> None:
        self._contexts = contexts.astype(np.intp)
        entries = self._table.take(self._contexts)
        self.guess, self.lead = entries >> 2, entries & 3

    def learn(self, symbols: np.ndarray, hit: np.ndarray) -> None:
        miss, zero_confidence = ~hit, self.lead == 0
        prediction = self.guess + (miss & zero_confidence) * (symbols - self.guess)
        delta = (hit & (self.lead < 3)).view(np.int8) - (miss & ~zero_confidence).view(
            np.int8
        )
        self._table[self._contexts] = (prediction << 2) + self.lead + delta


class _Mixer:
    """A weighted mixture of the order-0 frequencies and the order-1 and order-2 predictions.

    The weight set is selected by the two confidence counters and whether the predictions agree.
    Each weight tracks the share of the coded symbols' probability contributed by its order.
    """

    def __init__(self, alphabet_size: int, num_lanes: int) -> None:
        self._scale_bits = min(alphabet_size.bit_length() + 4, 22)
        self.total_bits = self._scale_bits + _WEIGHT_BITS
        self._counts = np.zeros(alphabet_size, np.int64)
        self._uncounted: list[np.ndarray] = []
        self._credit = np.tile(np.array([[8], [1], [1]]) << _WEIGHT_BITS, 32)
        self._orders = _Predictor(alphabet_size), _Predictor(1 << _ORDER_2_BITS)
        self._steps = 0
        self._last = np.zeros(num_lanes, np.int32)
        self._set_frequencies()
        self._set_weights()
        self._predict(self._last)

    def observe(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the coding interval (start, size) of each lane's symbol and update the model."""
        indices = symbols.astype(np.intp)
        start = self._weight * self._below.take(indices)
        contributions = [self._weight * self._frequency.take(indices)]
        for predictor, mass in zip(self._orders, self._masses):
            hit = symbols == predictor.guess
            start += mass * (symbols > predictor.guess)
            contributions.append(mass * hit)
            predictor.learn(symbols, hit)
        size = contributions[0] + contributions[1] + contributions[2]
        self._adapt(indices, contributions, size)
        self._predict(symbols)
        return start, size

    def symbols_at(self, targets: np.ndarray) -> np.ndarray:
        """Return the symbols whose intervals contain the targets.

        Subtracts the probability mass of the predictions, then looks up the order-0 table.
        """
        (order_1, order_2), (mass_1, mass_2) = self._orders, self._masses
        in_order = order_1.guess <= order_2.guess
        offset_1 = (
            targets
            - self._weight * self._below.take(order_1.guess)
            - mass_2 * ~in_order
        )
        offset_2 = (
            targets - self._weight * self._below.take(order_2.guess) - mass_1 * in_order
        )
        for offset, mass in ((offset_1, mass_1), (offset_2, mass_2)):
            targets = targets - np.minimum(offset * (offset > 0), mass)
        return self._symbol_of.take((targets / self._weight).astype(np.intp))

    def _predict(self, symbols: np.ndarray) -> None:
        order_1, order_2 = self._orders
        context_hash = (
            symbols.view(np.uint32) * 0x9E3779B1
            + self._last.view(np.uint32) * 0x85EBCA6B
        )
        order_1.look_up(symbols)
        order_2.look_up(context_hash >> (32 - _ORDER_2_BITS))
        self._last = symbols
        agree = order_1.guess == order_2.guess
        self._situation = (order_1.lead * 8 + order_2.lead * 2 + agree).astype(np.intp)
        self._masses = [masses.take(self._situation) for masses in self._mass_tables]
        prediction_weight = (self._masses[0] + self._masses[1]) >> self._scale_bits
        self._weight = (1 << _WEIGHT_BITS) - prediction_weight

    def _adapt(
        self, symbols: np.ndarray, contributions: list[np.ndarray], size: np.ndarray
    ) -> None:
        """Rebuild the weight and frequency tables, often during warm-up, then at fixed intervals."""
        self._steps += 1
        self._uncounted.append(symbols)
        if self._steps < 16 or self._steps % 16 == 0:
            for credit, contribution in zip(self._credit, contributions):
                credit -= credit >> 2
                np.add.at(
                    credit,
                    self._situation,
                    (contribution.astype(np.int64) << _WEIGHT_BITS) // size,
                )
            self._set_weights()
        if self._steps.bit_count() == 1 or self._steps % 128 == 0:
            self._counts += np.bincount(
                np.concatenate(self._uncounted), None, len(self._counts)
            )
            self._uncounted = []
            self._set_frequencies()

    def _set_weights(self) -> None:
        weights = 1 + self._credit[1:] * ((1 << _WEIGHT_BITS) - 3) // self._credit.sum(
            axis=0
        )
        self._mass_tables = (weights << self._scale_bits).astype(np.int32)

    def _set_frequencies(self) -> None:
        counts = 2 * self._counts + 1
        remaining_mass = (1 << self._scale_bits) - len(counts)
        bounds = lengths_to_bounds(counts) * remaining_mass // counts.sum() + np.arange(
            len(counts) + 1
        )
        self._below, self._frequency = bounds.astype(np.int32), np.diff(bounds).astype(
            np.int32
        )
        self._symbol_of = np.repeat(
            np.arange(len(counts), dtype=np.int32), self._frequency
        )


class _Encoder:
    """One range encoder per lane. Words are buffered with a carry bit, propagated at the end."""

    def __init__(self, num_lanes: int) -> None:
        self._low = np.zeros(num_lanes, np.uint64)
        self._range = np.full(num_lanes, _FULL_RANGE, np.uint64)
        self._shifted: list[tuple[np.ndarray, np.ndarray]] = []

    def narrow(self, start: np.ndarray, size: np.ndarray, total_bits: int) -> None:
        unit = self._range >> total_bits
        self._low += unit * start.astype(np.uint64)
        self._range = unit * size.astype(np.uint64)
        self._shift_out(np.flatnonzero(self._range < _MIN_RANGE))

    def finish(self) -> tuple[np.ndarray, np.ndarray]:
        """Flush the encoders and return the word count per lane and all words in lane order."""
        for _ in range(2):
            self._shift_out(np.arange(len(self._low)))
        lengths = np.bincount(np.concatenate([lanes for lanes, _ in self._shifted]))
        cursors = lengths_to_bounds(lengths)
        words = np.empty(cursors[-1], np.uint64)
        for lanes, shifted_words in self._shifted:
            words[cursors[lanes]] = shifted_words
            cursors[lanes] += 1
        while len(carry_idx := np.flatnonzero(words > 0xFFFFFFFF)):
            words[carry_idx] &= 0xFFFFFFFF
            words[carry_idx - 1] += 1
        return lengths.astype("<u2"), words.astype("<u4")

    def _shift_out(self, lanes: np.ndarray) -> None:
        low = self._low[lanes]
        self._shifted.append((lanes, low >> 31))
        self._low[lanes] = (low & (_MIN_RANGE - 1)) << 32
        self._range[lanes] <<= 32


class _Decoder:
    """One range decoder per lane, tracking the code value's offset from the start of the range."""

    def __init__(self, lengths: np.ndarray, words: np.ndarray) -> None:
        words = words.astype(np.uint64)
        starts = lengths_to_bounds(lengths)[:-1]
        # The window is 63 bits wide, so incoming words are offset by one bit from the stored words.
        self._incoming = (words[:-1] & 1) << 31 | words[1:] >> 1
        self._code = words[starts] << 31 | words[starts + 1] >> 1
        self._cursors = starts + 1
        self._range = np.full(len(lengths), _FULL_RANGE, np.uint64)

    def targets(self, total_bits: int) -> np.ndarray:
        self._unit = self._range >> total_bits
        return (self._code // self._unit).astype(np.int32)

    def narrow(self, start: np.ndarray, size: np.ndarray) -> None:
        self._code -= self._unit * start.astype(np.uint64)
        self._range = self._unit * size.astype(np.uint64)
        lanes = np.flatnonzero(self._range < _MIN_RANGE)
        cursors = self._cursors[lanes]
        self._code[lanes] = self._code[lanes] << 32 | self._incoming[cursors]
        self._cursors[lanes] = cursors + 1
        self._range[lanes] <<= 32
