"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest

from clicktide.llm.count_tree import CountTreeJoin
from clicktide.llm.jaccard_join import cluster_near_duplicates
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    reference_words,
    random_text,
)
from tests.support import assert_same_rows, track_shuffled_rows


def reference_components(sets, percent):
    component_ids = {key: key for key in sets}
    for a, b in itertools.combinations(sets, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            low, high = sorted((component_ids[a], component_ids[b]))
            component_ids = {
                key: low if component_id == high else component_id
                for key, component_id in component_ids.items()
            }
    return component_ids


def expected_groups(rows, width=5, percent=75):
    def get_shingles(words):
        starts = range(max(len(words) - width + 1, min(len(words), 1)))
        return {tuple(words[start : start + width]) for start in starts}

    sets = {doc_id: get_shingles(reference_words(text)) for doc_id, text in rows}
    return [
        (doc_id, len(sets[doc_id]), group_id)
        for doc_id, group_id in reference_components(sets, percent).items()
    ]


def make_near_duplicate_corpus(seed):
    """Build exact duplicates, near-duplicates around the threshold, a transitive chain and a common passage."""
    rng = random.Random(seed)
    original = random_text(rng, 120)
    passage = random_text(rng, 60)
    texts = [original] * 40 + [
        replace_random_words(rng, original, rng.randrange(1, 8)) for _ in range(90)
    ]
    texts += [f"{passage} {random_text(rng, rng.randrange(30))}" for _ in range(60)]
    texts += itertools.accumulate(
        [passage * 2, *range(25)], lambda text, _: replace_random_words(rng, text, 2)
    )
    texts += [random_text(rng, rng.randrange(1, 12), vocabulary=3) for _ in range(80)]
    texts += [
        original.upper().replace(" ", "\t\n"),
        "É b",
        "é b",
        "é B",
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    return list(zip(rng.sample(range(-500, 500), len(texts)), texts))


@pytest.mark.parametrize(
    ("width", "percent", "tile_places"),
    [(5, 75, 400), (5, 75, 12), (2, 50, 30), (5, 100, 400)],
)
def test_clusters_match_brute_force(spark, width, percent, tile_places):
    rows = make_near_duplicate_corpus(tile_places)
    result = cluster_near_duplicates(
        documents(spark, rows), width, percent, tile_places, chunk_bytes=20_000
    )
    assert_same_rows(result, expected_groups(rows, width, percent))


def test_threshold_is_inclusive_and_duplicate_or_null_ids_are_kept(spark):
    rows = [
        (1, "a b c d e f g"),
        (2, "a b c d e f g h"),
        (3, "b c d e f g h i"),
        (3, "p q"),
    ]
    rows += [(4, "P Q"), (4, "P Q"), (None, "p q")]
    assert_same_rows(
        cluster_near_duplicates(documents(spark, rows)),
        [
            (1, 3, 1),
            (2, 4, 1),
            (3, 4, 3),
            (3, 1, 3),
            (4, 1, 3),
            (4, 1, 3),
            (None, 1, None),
        ],
    )


def test_shuffle_size_scales_linearly_on_skewed_data(spark, tmp_path):
    def count_shuffled_rows(count):
        rng = random.Random(1)
        original = random_text(rng, 100)
        passage = random_text(rng, 60)
        suffixes = (
            " ".join(f"{n}-{word}" for word in range(8 + n % 11)) for n in range(count)
        )
        texts = [replace_random_words(rng, original, n % 5) for n in range(count)]
        texts += [f"{passage} {suffix}" for suffix in suffixes]
        with track_shuffled_rows(spark, tmp_path) as row_counts:
            cluster_near_duplicates(documents(spark, enumerate(texts)), tile_places=20)
        return sum(row_counts)

    assert count_shuffled_rows(4_000) < 4.5 * count_shuffled_rows(1_000)


def test_handles_empty_input(spark):
    assert cluster_near_duplicates(documents(spark, [])).isEmpty()


def run_jaccard_join(sets, percent=75):
    arrays = [np.array(sorted(tokens), np.uint64) for tokens in sets]
    tree = CountTreeJoin(arrays, np.arange(len(sets)), percent)
    tree.join(np.arange(len(sets)), np.arange(len(sets)))
    return tree


@pytest.mark.parametrize("seed", range(20))
def test_count_tree_components_match_brute_force(seed):
    rng = random.Random(seed)
    tokens = [rng.getrandbits(64) for _ in range(24)]
    sets = [set(rng.sample(tokens, rng.randint(1, 17))) for _ in range(120)]
    assert run_jaccard_join(sets).classes.tolist() == list(
        reference_components(dict(enumerate(sets)), 75).values()
    )


def test_count_tree_verifies_few_pairs_for_disjoint_or_near_duplicate_sets():
    rng = random.Random(1)
    disjoint_sets = [{rng.getrandbits(64) for _ in range(100)} for _ in range(300)]
    assert run_jaccard_join(disjoint_sets).verified == 0
    near_duplicate_join = run_jaccard_join(
        [disjoint_sets[0] | set(list(other)[:5]) for other in disjoint_sets]
    )
    assert set(near_duplicate_join.classes) == {
        0
    } and near_duplicate_join.verified < 2 * len(disjoint_sets)
