"""Tests for patience diff and line-level deduplication across documents."""

from __future__ import annotations

import itertools
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clicktide.llm.line_dedup import remove_repeated_lines, find_repeated_blocks
from clicktide.llm.patience import align
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, random_text
from tests.support import assert_same_rows

A, B, C, D = (f"{letter} " * 30 + "." for letter in "abcd")
SHORT_LINES = [f"short line {n}" for n in range(6)]

# Maps doc_id to (input lines, expected lines after deduplication).
CASES = {
    1: ([A, "ok", B, "", C, *SHORT_LINES], [A, "ok", B, "", C, *SHORT_LINES]),
    2: ([A, "ok", B, "", C, *SHORT_LINES, ""], [""]),
    3: (["own", f"  {A}\r", "", "ok", "own too"], ["own", "own too"]),
    4: ([C, "x", B, "y", A, A], ["x", "y"]),
    5: (["ok", "new", *SHORT_LINES[:2]], ["ok", "new", *SHORT_LINES[:2]]),
    6: (["before", *SHORT_LINES[1:], "after"], ["before", "after"]),
    7: (SHORT_LINES[::-1], SHORT_LINES[::-1]),
    8: ([D, D], [D, D]),
    9: (["", D, B, "end", ""], ["", "end", ""]),
}


@settings(deadline=None, database=None)
@given(st.text("abcdef"), st.text("abcdef"))
def test_alignment_is_a_maximal_common_subsequence(old, new):
    matches = align(old, new)
    assert all(old[i] == new[j] for i, j in matches)
    for (i, j), (next_i, next_j) in itertools.pairwise(
        [(-1, -1), *matches, (len(old), len(new))]
    ):
        assert i < next_i and j < next_j
        assert not set(old[i + 1 : next_i]) & set(new[j + 1 : next_j])


def test_alignment_prefers_unique_items_over_frequent_ones():
    assert align("xU}}}y", "z}}}Uw") == [(1, 4)]


@pytest.fixture(scope="module")
def cases(spark):
    return documents(
        spark, [(doc_id, "\n".join(lines)) for doc_id, (lines, _) in CASES.items()]
    )


def test_removes_repeated_passages_from_later_documents_only(cases):
    deduplicated_df = remove_repeated_lines(cases)
    assert deduplicated_df.dtypes == cases.dtypes
    assert_same_rows(
        deduplicated_df.select("doc_id", "text", "spans"),
        [
            (doc_id, "\n".join(expected_lines), "extra")
            for doc_id, (_, expected_lines) in CASES.items()
        ],
    )


def test_repeated_blocks_reference_their_source(cases):
    blocks = find_repeated_blocks(cases).filter("doc_id IN (2, 6, 9)").drop("version")
    assert_same_rows(
        blocks, [(2, 0, 10, 1, 0), (6, 1, 5, 1, 5), (9, 0, 1, 8, 0), (9, 1, 1, 1, 2)]
    )


def test_keeps_long_lines_only_in_their_first_document(spark):
    rng = random.Random(1)
    line_pool = [random_text(rng, 30) for _ in range(300)]
    docs = [
        rng.choices(line_pool, k=rng.randrange(9)) + [A] * (n % 3 == 0)
        for n in range(500)
    ]
    docs += [line_pool * 10, line_pool[::-1]]
    expected, seen = [], set()
    for doc_id, lines in enumerate(docs):
        expected_lines = [line for line in lines if line not in seen]
        expected.append(
            (doc_id, "\n".join(expected_lines), len(lines) - len(expected_lines))
        )
        seen.update(lines)
    docs_df = documents(spark, enumerate(map("\n".join, docs)))
    deduplicated_df = remove_repeated_lines(docs_df, count_as="n_cut")
    assert_same_rows(deduplicated_df.select("doc_id", "text", "n_cut"), expected)


def test_removes_passage_from_long_text_with_few_distinct_lines(spark):
    rng = random.Random(2)
    first, second = (rng.choices("01234", k=30_000) for _ in range(2))
    rows = [first, [*second, "x", *first[100:400], "y"]]
    deduplicated_df = remove_repeated_lines(
        documents(spark, enumerate(map("\n".join, rows)))
    )
    assert_same_rows(
        deduplicated_df.select("text"),
        [("\n".join(first),), ("\n".join([*second, "x", "y"]),)],
    )


def test_removes_passage_whose_lines_first_appear_in_separate_documents(spark):
    texts = [*SHORT_LINES, "\n".join(SHORT_LINES), "\n".join(["own", *SHORT_LINES])]
    deduplicated_df = remove_repeated_lines(documents(spark, enumerate(texts)))
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"), list(enumerate([*texts[:-1], "own"]))
    )


@pytest.mark.parametrize("min_chars", [1, 8, 20])
def test_repeated_blocks_match_brute_force(spark, min_chars):
    rng = random.Random(min_chars)
    line_pool = [
        letter * size for letter, size in zip("abcdefg", (1, 2, 3, 5, 7, 11, 25))
    ]
    docs = [
        rng.choices([*line_pool, f"own {n}"], k=rng.randrange(25)) for n in range(200)
    ]
    expected, seen = set(), set()
    for doc_id, lines in enumerate(docs):
        bounds = itertools.combinations(range(len(lines) + 1), 2)
        runs = {range(start, stop): tuple(lines[start:stop]) for start, stop in bounds}
        for line_numbers, run in runs.items():
            if run in seen and sum(map(len, run)) >= min_chars:
                expected.update((doc_id, line_number) for line_number in line_numbers)
        seen.update(runs.values())

    docs_df = documents(spark, enumerate(map("\n".join, docs)))
    covered = set()
    for doc_id, _, line, n_lines, source_id, source_line in find_repeated_blocks(
        docs_df, min_chars
    ).collect():
        assert source_id < doc_id
        assert (
            docs[doc_id][line : line + n_lines]
            == docs[source_id][source_line : source_line + n_lines]
        )
        covered.update(
            (doc_id, line_number) for line_number in range(line, line + n_lines)
        )
    assert covered == expected


def test_handles_edge_case_rows(spark):
    unchanged_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, A),
        (10, A),
        (10, A),
        (10, B),
        (20, None),
        (21, ""),
    ]
    rows = [*unchanged_rows, (11, f"{A}\nx"), (11, f"{A}\nx"), (11, f"y\n{B}")]
    deduplicated_df = remove_repeated_lines(documents(spark, rows)).select(
        "doc_id", "text"
    )
    assert_same_rows(
        deduplicated_df, [*unchanged_rows, (11, "x"), (11, "x"), (11, "y")]
    )
    assert remove_repeated_lines(documents(spark, [])).isEmpty()
