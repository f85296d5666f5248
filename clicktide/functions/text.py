"""String helpers for the event format, which treats all characters up to U+0020 as whitespace."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

BLANK_PATTERN = r"\A[\x00-\x20]*+\z"


def is_blank(text: Column) -> Column:
    """Check whether the string is empty or all whitespace; null for null input."""
    return text.rlike(BLANK_PATTERN)


def trim_start(text: Column) -> Column:
    """Strip leading whitespace. Most values have none and skip the regex."""
    return F.when(text >= "!", text).otherwise(
        F.regexp_replace(text, r"\A[\x00-\x20]+", "")
    )


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
