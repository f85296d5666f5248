"""Tests for sum-of-squares bin packing against its definition, and for packed sequence round trips."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clicktide.llm.packing import (
    assemble_sequences,
    split_documents,
    pack_pieces,
    pack_sum_of_squares,
)
from clicktide.llm.support.tokenizing import DocumentEncoder, get_vocabulary_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    reference_token_ids,
    random_text,
)
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def encoder(spark):
    return DocumentEncoder(spark, get_vocabulary_path("word_bpe_49k.json"), end_id=1)


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 12), max_size=80))
def test_each_placement_minimizes_sum_of_squares(lengths):
    def compute_placement_cost(sequence_id, length):
        levels = (fill_levels + Counter({sequence_id: length})).values()
        return sum(count**2 for level, count in Counter(levels).items() if level < 12)

    fill_levels = Counter()
    for length, (sequence_id, offset) in zip(
        lengths, pack_sum_of_squares(lengths, 12), strict=True
    ):
        candidates = [
            candidate
            for candidate in fill_levels
            if fill_levels[candidate] + length <= 12
        ]
        if not candidates or 12 * len(fill_levels) < sum(lengths):
            candidates.append(len(fill_levels))
        assert sequence_id in candidates and offset == fill_levels[sequence_id]
        assert compute_placement_cost(sequence_id, length) == min(
            compute_placement_cost(n, length) for n in candidates
        )
        fill_levels[sequence_id] += length


def test_rejects_piece_larger_than_capacity():
    with pytest.raises(ValueError):
        pack_sum_of_squares([13], 12)


def test_sequences_contain_all_pieces_with_high_utilization(spark, encoder):
    rng, capacity = random.Random(1), 128
    texts = [
        random_text(rng, int(rng.lognormvariate(3, 1))) for _ in range(1_500)
    ] + EDGE_CASE_TEXTS
    rows = [*enumerate(texts), (-1, "a " * 127), (-2, "a " * 128)]
    rows += [(None, "no id"), (-3, "b"), (-3, "b")]
    pieces = split_documents(documents(spark, rows), encoder, capacity)
    packed_df = pack_pieces(pieces, capacity, group_pieces=700)
    sequence_rows = assemble_sequences(packed_df).collect()
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist() for row in sequence_rows
    }

    assert_same_rows(
        [
            (*row[:3], sequences[row.sequence_id][row.offset : row.offset + row.length])
            for row in packed_df.collect()
        ],
        [
            (doc_id, start // capacity, start, ids[start : start + capacity])
            for doc_id, ids in (
                (doc_id, reference_token_ids(text)) for doc_id, text in rows
            )
            for start in range(0, len(ids), capacity)
        ],
    )
    sizes = [len(ids) for ids in sequences.values()]
    assert max(sizes) == capacity and sum(sizes) > 0.995 * capacity * len(sizes)


def test_handles_empty_input(spark, encoder):
    assert pack_pieces(split_documents(documents(spark, []), encoder, 8), 8).isEmpty()
