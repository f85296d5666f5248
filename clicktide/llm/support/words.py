"""Vectorized 64-bit hashing of words and n-grams over batches of texts."""

from __future__ import annotations

import string
from collections.abc import Sequence
from functools import cached_property

import numpy as np

from clicktide.llm.support.arrays import lengths_to_bounds, concat_ranges

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def make_translation_table(
    separators: str = string.whitespace, lower_case: bool = True
) -> bytes:
    """Build a byte table that maps ASCII separators to spaces and optionally lowercases A-Z."""
    table = bytes.maketrans(separators.encode(), b" " * len(separators))
    return table.lower() if lower_case else table


LOWER_CASE_TABLE = make_translation_table()


class Words:
    """The words of a batch of UTF-8 texts, stored in one contiguous buffer.

    Attributes:
        starts, lengths: Byte offset and length of each word in ``data``.
        bounds: Word offsets, where text ``i`` spans words ``bounds[i]:bounds[i + 1]``.
    """

    def __init__(self, texts: Sequence[bytes], table: bytes = LOWER_CASE_TABLE) -> None:
        # Pad with spaces so that an 8-byte read from any offset in a word stays in bounds.
        self.data = b" ".join([b"", *texts, b" " * 8]).translate(table)
        is_space = np.frombuffer(self.data, np.uint8) == ord(" ")
        edges = np.flatnonzero(is_space[1:] != is_space[:-1])
        self.starts = edges[::2] + 1
        self.lengths = edges[1::2] - edges[::2]
        self.bounds = np.searchsorted(
            self.starts, lengths_to_bounds([len(text) + 1 for text in texts])
        )

    @cached_property
    def hashes(self) -> np.ndarray:
        """The hash of each word, computed over all of its bytes in 8-byte blocks."""
        heads = self._octets(self.starts, self.lengths)
        hashes = _mix64(heads + self.lengths.view(np.uint64) * _GOLDEN_RATIO)
        long_indices = np.flatnonzero(self.lengths > 8)
        extra_blocks = (self.lengths[long_indices] - 1) // 8
        word_indices = np.repeat(long_indices, extra_blocks)
        offsets = 8 * concat_ranges(1, extra_blocks)
        tails = self._octets(
            self.starts[word_indices] + offsets, self.lengths[word_indices] - offsets
        )
        np.add.at(
            hashes,
            word_indices,
            _mix64(tails - offsets.view(np.uint64) * _GOLDEN_RATIO),
        )
        return hashes

    def by_text(self) -> list[np.ndarray]:
        """Return one array of word hashes per text."""
        return np.split(self.hashes, self.bounds[1:])[:-1]

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def spell(self, indices: np.ndarray) -> list[str]:
        """Decode the words at the given indices to strings."""
        sizes = self.lengths[indices] + 1
        word_bytes = np.frombuffer(self.data, np.uint8)[
            concat_ranges(self.starts[indices], sizes)
        ]
        word_bytes[np.cumsum(sizes) - 1] = ord(" ")
        return word_bytes.tobytes().decode(errors="replace").split(" ")[:-1]

    def detach_endings(self, indices: np.ndarray, suffix_lengths: np.ndarray) -> None:
        """Split the given words' suffixes into separate words. Must be called before hashing."""
        self.lengths[indices] -= suffix_lengths
        self.starts = np.insert(
            self.starts, indices + 1, self.starts[indices] + self.lengths[indices]
        )
        self.lengths = np.insert(self.lengths, indices + 1, suffix_lengths)
        self.bounds += np.searchsorted(indices, self.bounds)

    def _octets(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        sliding_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return sliding_view[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")


def extend_hashes(prefix_hashes: np.ndarray, word_hashes: np.ndarray) -> np.ndarray:
    """Extend each n-gram hash by one more word."""
    return prefix_hashes * _GOLDEN_RATIO + word_hashes


def window_hashes(word_hashes: np.ndarray, offsets: Sequence[int]) -> np.ndarray:
    """Hash the words at ``offsets`` in each full sliding window. Offsets must ascend from 0."""
    num_windows = max(len(word_hashes) - offsets[-1], 0)
    hashes = word_hashes[:num_windows]
    for offset in offsets[1:]:
        hashes = extend_hashes(hashes, word_hashes[offset : offset + num_windows])
    return hashes


def shingle_hashes(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each ``width``-word shingle of a text. A shorter text is hashed as a single shingle."""
    return window_hashes(word_hashes, range(max(min(width, len(word_hashes)), 1)))


def _mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer in place."""
    values ^= values >> 30
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values
