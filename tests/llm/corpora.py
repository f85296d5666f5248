"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clicktide.llm.support.tokenizing import get_vocabulary_path
from tests.support import make_df

DOCS_SCHEMA = "doc_id bigint, text string"
LABELS_SCHEMA = "doc_id bigint, label int"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "\x00",
    "É é\u00a0x\u2028y 秋天 😀",
    "x" * 70_000,
]

# Column names that the operators use internally.
_CLASHING_COLUMNS = (
    *(
        "row",
        "score",
        "label",
        "version",
        "line",
        "spans",
        "cut",
        "chunk",
        "words",
        "seeds",
    ),
    *(
        "shard",
        "checksum",
        "refers_to",
        "number",
        "place",
        "others",
        "n_cut",
        "_salt",
        "a.b",
    ),
)
_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def documents(
    spark: SparkSession, rows: Iterable, schema: str = DOCS_SCHEMA
) -> DataFrame:
    """Build a multi-partition DataFrame with extra columns that collide with internal names."""
    extra_cols = dict.fromkeys(_CLASHING_COLUMNS, F.lit("extra"))
    return make_df(spark, rows, schema).withColumns(extra_cols).repartition(3)


def random_text(rng: random.Random, num_words: int, vocabulary: int = 5_000) -> str:
    """Generate random lowercase words, skewed toward the start of the vocabulary."""
    word_ids = (int(vocabulary ** rng.random()) for _ in range(num_words))
    return " ".join(
        "".join("bacedofuhy"[int(digit)] for digit in str(n)) for n in word_ids
    )


def replace_random_words(rng: random.Random, text: str, num_replacements: int) -> str:
    """Replace randomly chosen words in the text with new ones."""
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"new{rng.randrange(10**9)}"
    return " ".join(words)


def reference_words(text: str | None) -> list[str]:
    """Split the text on ASCII whitespace, lowercasing only A to Z."""
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER_CASE))


def reference_token_ids(
    text: str | None, vocabulary: str = "word_bpe_49k.json"
) -> list[int]:
    """Encode the text directly with the tokenizer and append the EOS token ID (1)."""
    return [*_tokenizer(vocabulary).encode(text or "", add_special_tokens=False).ids, 1]


@cache
def _tokenizer(vocabulary: str) -> Tokenizer:
    return Tokenizer.from_file(get_vocabulary_path(vocabulary))
