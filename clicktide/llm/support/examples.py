"""Sampling and deduplication of labelled training examples for classifiers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktide.llm.support.tasks import Columns, map_texts, text_bytes
from clicktide.llm.support.words import Words, shingle_hashes

_SHINGLE_WORDS = 5
# Each odd multiplier defines a different permutation of the shingle hashes, giving one MinHash.
_MINHASH_SEEDS = np.array(
    [1, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB], np.uint64
)


def sample_labelled_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return (text, label) for a hash-based sample of at most ``max_examples`` (doc_id, label) rows.

    The limit allows the labels to be broadcast, which avoids shuffling the corpus. Null ids, null
    labels and empty texts are dropped. Duplicate texts are merged into one example with their mean
    label.
    """
    if max_examples < 1:
        raise ValueError("max_examples must be positive")
    valid_df = labels.select("doc_id", F.col("label").cast("double")).dropna()
    id_hash = F.xxhash64("doc_id")
    # Downsample first to keep the final top-N small, however many partitions the labels have.
    modulus = max(valid_df.count() // (2 * max_examples), 1)
    sample_df = (
        valid_df.filter(F.pmod(id_hash, F.lit(modulus)) == 0)
        .orderBy(id_hash, "label")
        .limit(max_examples)
    )
    return (
        docs.select("doc_id", text_bytes())
        .join(F.broadcast(sample_df), "doc_id")
        .filter(F.length("text") > 0)
        .groupBy("text")
        .agg(F.avg("label").alias("label"))
    )


def drop_near_duplicates(examples: DataFrame) -> DataFrame:
    """Keep the examples that have the lowest text hash in all of their (label, MinHash) groups.

    Otherwise, a text with thousands of near-duplicates would make each of its words look like a
    strong predictor of its label. ``examples`` is read twice and must come from
    :func:`sample_labelled_examples`.
    """
    keyed_df = examples.withColumn("key", F.xxhash64("text"))
    signatures_df = map_texts(
        keyed_df, _compute_minhashes, "key long, label double, values array<long>"
    )
    retained_keys_df = (
        signatures_df.select(
            "key", "label", F.posexplode("values").alias("order", "value")
        )
        .groupBy("label", "order", "value")
        .agg(F.min("key").alias("key"))
        .groupBy("key")
        .count()
        .filter(F.col("count") == len(_MINHASH_SEEDS))
    )
    return keyed_df.join(F.broadcast(retained_keys_df), "key", "left_semi").drop("key")


def _compute_minhashes(batch: pa.RecordBatch) -> Columns:
    signatures = [
        np.outer(_MINHASH_SEEDS, shingle_hashes(word_hashes, _SHINGLE_WORDS)).min(
            axis=1, initial=2**64 - 1
        )
        for word_hashes in Words(batch["text"].to_pylist()).by_text()
    ]
    return (
        batch["key"],
        batch["label"],
        [signature.view(np.int64) for signature in signatures],
    )
