"""Tests for spaced-seed contamination detection against a brute-force sliding-window search."""

from __future__ import annotations

import itertools
import random

import pytest

from clicktide.llm.decontamination import MatchTolerance, find_contamination
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    random_text,
)
from tests.support import assert_same_rows

ITEMS_SCHEMA = "item_id bigint, text string"
QUESTION = "Which große café, of the twelve that line the old harbour road, opens first on Sundays?"


def overlaps(text, item, tolerance):
    def get_windows(content):
        return list(zip(*(content.split()[n:] for n in range(tolerance.window))))

    pairs = itertools.product(get_windows(text), get_windows(item))
    return any(
        sum(a != b for a, b in zip(*pair)) <= tolerance.replaced for pair in pairs
    )


@pytest.mark.parametrize(
    "tolerance", [MatchTolerance(), MatchTolerance(16, 3, 7), MatchTolerance(8, 0, 8)]
)
def test_masks_cover_all_combinations_of_replaced_positions(tolerance):
    for replaced_positions in itertools.combinations(
        range(tolerance.window), tolerance.replaced
    ):
        assert any(
            all(shift + offset not in replaced_positions for offset in mask)
            for mask in tolerance.masks
            for shift in range(tolerance.window - mask[-1])
        )


@pytest.mark.parametrize("tolerance", [MatchTolerance(), MatchTolerance(16, 3, 7)])
def test_contamination_matches_brute_force(spark, tolerance):
    rng = random.Random(1)
    items = [random_text(rng, rng.randrange(16, 30), vocabulary=30) for _ in range(6)]

    def make_text():
        words = rng.choice([items[0], rng.choice(items)]).split()[rng.randrange(6) :]
        passage = replace_random_words(rng, " ".join(words), rng.randrange(8))
        return f"{random_text(rng, rng.randrange(9), 30)} {passage} {random_text(rng, rng.randrange(9), 30)}"

    texts = [make_text() for _ in range(200)]
    input_dfs = documents(spark, enumerate(texts)), documents(
        spark, enumerate(items), ITEMS_SCHEMA
    )
    result = find_contamination(*input_dfs, tolerance)
    expected = [
        [n for n, item in enumerate(items) if overlaps(text, item, tolerance)]
        for text in texts
    ]
    assert 40 < sum(map(bool, expected)) < 180
    assert_same_rows(
        result.selectExpr("doc_id", "contaminated", "array_distinct(overlaps.item_id)"),
        [
            (doc_id, bool(item_ids), item_ids)
            for doc_id, item_ids in enumerate(expected)
        ],
    )


def test_locates_overlaps_ignoring_case_and_punctuation(spark):
    words = QUESTION.split()
    short_item = "one two three four five six seven eight"
    items = [
        (1, QUESTION),
        (1, QUESTION),
        (2, short_item),
        (3, "the old harbour"),
        (4, None),
        (5, ""),
    ]
    contaminated_cases = {
        10: ("filler " * 30_000 + f"“{QUESTION.upper()}”", [(1, 30_000, 0, 16, 0)]),
        11: (QUESTION.replace("twelve", "ten").replace(" ", " | "), [(1, 0, 0, 16, 1)]),
        12: (" ".join(words[3:]), [(1, 0, 3, 13, 0)]),
        None: (f"so {short_item}", [(2, 1, 0, 8, 0)]),
    }
    clean_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, " ".join(words[:8])),
        (21, " ".join(words[8:])),
    ]
    clean_rows += [(22, short_item.replace("eight", "nine"))] * 2
    docs = documents(
        spark,
        [(doc_id, text) for doc_id, (text, _) in contaminated_cases.items()]
        + clean_rows,
    )
    assert_same_rows(
        find_contamination(
            docs.orderBy("doc_id").coalesce(1), documents(spark, items, ITEMS_SCHEMA)
        ),
        [(doc_id, True, spans) for doc_id, (_, spans) in contaminated_cases.items()]
        + [(doc_id, False, []) for doc_id, _ in clean_rows],
    )


def test_handles_empty_inputs(spark):
    docs = documents(spark, [(1, QUESTION)])
    items = documents(spark, [(1, QUESTION)], ITEMS_SCHEMA)
    assert_same_rows(find_contamination(docs, items.limit(0)), [(1, False, [])])
    assert find_contamination(docs.limit(0), items).isEmpty()
