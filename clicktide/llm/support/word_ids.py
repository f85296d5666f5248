"""Fast tokenization for vocabularies where a text's ids are the concatenation of its words' ids.

Each distinct word is tokenized once and cached. All fast paths are derived from the tokenizer
itself and validated against it, so the ids match its output exactly.
"""

from __future__ import annotations

import re
import string
from collections.abc import Sequence

import numpy as np
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

from clicktide.llm.support.arrays import lengths_to_bounds, concat_ranges
from clicktide.llm.support.words import Words, make_translation_table

_CASE_PRESERVING_TABLE = make_translation_table(lower_case=False)
_PUNCTUATION = ".,;:!?)#$%&*"
_IS_PUNCTUATION = np.isin(np.arange(256), list(_PUNCTUATION.encode()))
_PROBE_TEXT = " It's  two\t3 4 .\n\nNew\vYork\f- e.g. McCaféÑ?!\r\n" + " ".join(
    f"a{m}" for m in _PUNCTUATION
)
# Latin letters that remain alphabetic when lowercased. Their normalization is context-independent.
_LATIN_LETTERS = [
    letter for letter in map(chr, range(0x250)) if letter.lower().isalpha()
]
# Lookup table of whether a pair of bytes ends with one of these letters.
_ENDS_IN_LETTER = np.zeros((256, 256), bool)
_ENDS_IN_LETTER[:, list(string.ascii_letters.encode())] = True
_ENDS_IN_LETTER[
    *zip(*(char.encode() for char in _LATIN_LETTERS if not char.isascii()))
] = True
# A single-token sentinel that rarely occurs in real text.
_WORD_SEPARATOR = "\x01"

_CACHE_SLOTS = 1 << 22
_CACHE_MAX_IDS = 1 << 24
_WORDS_PER_CALL = 1_000


def supports_word_cache(tokenizer: Tokenizer) -> bool:
    """Check if a tokenizer works with :class:`WordTokenCache`. Whitespace in tokens rules it out."""
    ids, _ = WordTokenCache(tokenizer, slots=1).encode([_PROBE_TEXT.encode()])
    return ids.tolist() == tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids


class WordTokenCache:
    """Fixed-size, direct-mapped cache of token ids by word hash. Collisions evict the old entry."""

    def __init__(
        self,
        tokenizer: Tokenizer,
        slots: int = _CACHE_SLOTS,
        room: int = _CACHE_MAX_IDS,
    ):
        self._tokenizer, self._room = tokenizer, room
        self._bare_model = _FastPathModel(tokenizer)
        # Each slot holds a word's hash and the span of its ids, packed as offset * 2**32 + length.
        self._slots = np.zeros((slots, 2), np.int64)
        self._ids = np.empty(
            room, np.min_scalar_type(max(tokenizer.get_vocab().values()))
        )
        self._used = 0

    def encode(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of UTF-8 texts and the offsets that delimit them."""
        if self._used >= self._room:
            self._slots[:], self._used = 0, 0
        words = _split_words_and_punctuation(texts)
        hashes = words.hashes.view(np.int64)
        slots = hashes & (len(self._slots) - 1)
        cached_hashes, spans = self._slots.take(slots, axis=0).T
        misses = np.flatnonzero(cached_hashes != hashes)
        if len(misses):
            _, first_indices, inverse = np.unique(
                hashes[misses], return_index=True, return_inverse=True
            )
            unique_misses = misses[first_indices]
            new_spans = self._learn(words.spell(unique_misses))
            spans[misses] = new_spans[inverse]
            self._slots[slots[unique_misses]] = np.column_stack(
                (hashes[unique_misses], new_spans)
            )
        lengths = spans & 0xFFFFFFFF
        return (
            self._ids.take(concat_ranges(spans >> 32, lengths)),
            lengths_to_bounds(lengths)[words.bounds],
        )

    def _learn(self, new_words: list[str]) -> np.ndarray:
        words = np.array(new_words, object)
        spans = np.empty(len(new_words), np.int64)
        use_fast_path = self._bare_model.accepts(new_words)
        for mask, tokenize in (
            (use_fast_path, self._bare_model.tokenize),
            (~use_fast_path, self._tokenize),
        ):
            indices = np.flatnonzero(mask)
            for start in range(0, len(indices), _WORDS_PER_CALL):
                batch_indices = indices[start : start + _WORDS_PER_CALL]
                spans[batch_indices] = self._store(
                    *tokenize(words[batch_indices].tolist())
                )
        return spans

    def _tokenize(self, words: list[str]) -> tuple[Sequence[int], np.ndarray]:
        encoding = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        return encoding.ids, np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(words)
        )

    def _store(self, ids: Sequence[int], lengths: np.ndarray) -> np.ndarray:
        bounds = self._used + lengths_to_bounds(lengths)
        if bounds[-1] > len(self._ids):
            self._ids = np.pad(self._ids, (0, len(ids) + len(self._ids) // 8))
        self._ids[self._used : bounds[-1]] = ids
        self._used = bounds[-1]
        return bounds[:-1] << 32 | lengths


class _FastPathModel:
    """The tokenizer's model without normalization and pre-tokenization, which dominate its runtime.

    For words made of Latin letters, those steps reduce to a per-character translation.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = Tokenizer(tokenizer.model)
        self._tokenizer.pre_tokenizer = WhitespaceSplit()
        self._divider_ids = tokenizer.encode(
            _WORD_SEPARATOR, add_special_tokens=False
        ).ids
        self._divider = f" {''.join(_pre_tokenize(tokenizer, _WORD_SEPARATOR))} "
        self._respelling = {}
        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        suffix = getattr(tokenizer.model, "end_of_word_suffix", None) or ""
        has_separator = self._divider_ids == [
            tokenizer.token_to_id(self._divider.strip() + suffix)
        ]
        if has_separator and not any(map(str.isalpha, added_tokens)):
            for letter in _LATIN_LETTERS:
                if match := re.fullmatch(
                    r"a(\S+)a", " ".join(_pre_tokenize(tokenizer, f"a{letter}a"))
                ):
                    self._respelling[ord(letter)] = match[1]
        self._letters = frozenset(map(chr, self._respelling))

    def accepts(self, words: list[str]) -> np.ndarray:
        return np.fromiter(map(self._letters.issuperset, words), bool, len(words))

    def tokenize(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the number of tokens per word."""
        text = " ".join(words).translate(self._respelling).replace(" ", self._divider)
        ids = np.array(
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
        )
        separators = np.flatnonzero(ids == self._divider_ids[0])
        return (
            np.delete(ids, separators),
            np.diff(separators, prepend=-1, append=len(ids)) - 1,
        )


def _split_words_and_punctuation(texts: Sequence[bytes]) -> Words:
    """Split texts into words, detaching up to three punctuation marks after a word's last letter.

    This reduces the number of distinct words.
    """
    words = Words(texts, _CASE_PRESERVING_TABLE)
    data = np.frombuffer(words.data, np.uint8)
    ends = words.starts + words.lengths
    indices = np.flatnonzero(_IS_PUNCTUATION.take(data.take(ends - 1)))
    split_offsets = ends[indices] - 1
    for _ in range(2):
        split_offsets -= _IS_PUNCTUATION[data[split_offsets - 1]]
    follows_letter = _ENDS_IN_LETTER[data[split_offsets - 2], data[split_offsets - 1]]
    words.detach_endings(
        indices[follows_letter], (ends[indices] - split_offsets)[follows_letter]
    )
    return words


def _pre_tokenize(tokenizer: Tokenizer, text: str) -> list[str]:
    """Normalize and pre-tokenize the text, returning the pieces that the model would receive."""
    if tokenizer.normalizer is not None:
        text = tokenizer.normalizer.normalize_str(text)
    if tokenizer.pre_tokenizer is None:
        return [text]
    return [piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)]
