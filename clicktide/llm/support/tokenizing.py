"""Tokenization using a vocabulary file from the ``tokenizers`` library."""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence
from functools import partial
from pathlib import Path

import numpy as np
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from clicktide.llm.support.arrays import lengths_to_bounds
from clicktide.llm.support.tasks import cached_within_step
from clicktide.llm.support.word_ids import WordTokenCache, supports_word_cache

# Token ids are stored in binary columns as little-endian unsigned 32-bit integers.
TOKEN_ID_DTYPE = np.dtype("<u4")


def get_vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"], name))


class DocumentEncoder:
    """Encodes whole texts as token ids, adding no special tokens except a trailing ``end_id``.

    The vocabulary is read on the driver and broadcast to the executors.
    """

    def __init__(self, spark: SparkSession, vocabulary_path: str, end_id: int) -> None:
        self._definition = spark.sparkContext.broadcast(
            Path(vocabulary_path).read_text("utf-8")
        )
        self._end_id = end_id

    def encode(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of UTF-8 texts and the offsets that delimit them."""
        ids, bounds = _load_encoder(self._definition.value)(texts)
        terminated_ids = np.insert(ids.astype(TOKEN_ID_DTYPE), bounds[1:], self._end_id)
        return terminated_ids, bounds + np.arange(len(bounds))


@cached_within_step
def _load_encoder(
    tokenizer_json: str,
) -> Callable[[Sequence[bytes]], tuple[np.ndarray, np.ndarray]]:
    # Spark already runs one task per core, so tokenizer threads would oversubscribe the CPU.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if supports_word_cache(tokenizer):
        return WordTokenCache(tokenizer).encode
    return partial(_encode_full_texts, tokenizer)


def _encode_full_texts(
    tokenizer: Tokenizer, texts: Sequence[bytes]
) -> tuple[np.ndarray, np.ndarray]:
    strings = [text.decode(errors="replace") for text in texts]
    encodings = tokenizer.encode_batch_fast(strings, add_special_tokens=False)
    ids_per_text = [np.array(encoding.ids, TOKEN_ID_DTYPE) for encoding in encodings]
    return np.concatenate(ids_per_text), lengths_to_bounds(
        [len(ids) for ids in ids_per_text]
    )
