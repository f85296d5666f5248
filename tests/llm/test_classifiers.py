"""Tests for quality and toxicity scoring. All low-quality and toxic samples are synthetic."""

from __future__ import annotations

import random

import numpy as np
import pytest

from clicktide.llm.folding import fold_words
from clicktide.llm.quality import fit_quality_model, score_quality
from clicktide.llm.toxicity import Lexicon, learn_term_weights, score_toxicity
from tests.llm.corpora import (
    LABELS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    random_text,
)
from tests.support import assert_same_rows, make_df

TEXT_CORRUPTIONS = [
    lambda text: text.upper().replace(" ", "?! "),
    lambda text: text.replace(" ", " >> "),
    lambda text: " ".join(word for word in text.split()[:8] for _ in range(20)),
]


@pytest.fixture(scope="module")
def graded():
    """Return (doc_id, text, label) rows in which every fourth text is corrupted."""
    rng, rows = random.Random(1), []
    for doc_id in range(400):
        text = random_text(rng, rng.randrange(30, 200))
        is_good = doc_id % 4 > 0
        rows.append(
            (
                doc_id,
                text if is_good else rng.choice(TEXT_CORRUPTIONS)(text),
                int(is_good),
            )
        )
    return rows


@pytest.fixture(scope="module")
def model(spark, graded):
    labels = make_df(
        spark, [(doc_id, label) for doc_id, _, label in graded[:300]], LABELS_SCHEMA
    )
    return fit_quality_model(
        documents(spark, [row[:2] for row in graded]), labels, max_examples=250
    )


def test_quality_model_is_accurate_on_held_out_texts(spark, graded, model):
    assert len(model.labels) == 250
    scores = dict(
        score_quality(documents(spark, [row[:2] for row in graded]), model).collect()
    )
    assert (
        sum((scores[doc_id] >= 0.5) == label for doc_id, _, label in graded[300:]) >= 98
    )


def test_batched_knn_scores_match_per_text_reference(spark, graded, model):
    texts = [f"{a[1]} {b[1]}" for a, b in zip(graded[::2], graded[1::2])]

    def compute_knn_score(text):
        similarities = [
            float(example @ model.embed([text.encode()])[0])
            for example in model.examples
        ]
        nearest = np.argsort(similarities)[-40:]
        return np.average(
            model.labels[nearest], weights=np.take(similarities, nearest) ** 8
        )

    scores = dict(
        score_quality(documents(spark, enumerate(texts)), model, 40).collect()
    )
    assert [scores[n] for n in range(12)] == pytest.approx(
        [compute_knn_score(text) for text in texts[:12]]
    )
    assert any(0.01 < scores[n] < 0.99 for n in range(12))


def test_quality_uses_full_text_and_scores_edge_case_rows(spark, graded, model):
    good_text = random_text(random.Random(2), 3_000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, good_text),
        (8, good_text),
        (8, good_text),
    ]
    rows.append((9, f"{good_text} {TEXT_CORRUPTIONS[0](good_text) * 20}"))
    scores = score_quality(documents(spark, rows), model).collect()
    assert len(scores) == len(rows) and all(0 <= score <= 1 for _, score in scores)
    scores_by_id = dict(scores)
    assert scores_by_id[0] == scores_by_id[1] == scores_by_id[2] == 0
    assert scores_by_id[9] < 0.3 < scores_by_id[8] == scores_by_id[None]


def test_classifiers_handle_empty_inputs(spark):
    docs = documents(spark, [(1, "a")])
    empty_docs = documents(spark, [])
    labels = make_df(spark, [], LABELS_SCHEMA)
    assert_same_rows(score_quality(docs, fit_quality_model(docs, labels)), [(1, 0.5)])
    assert score_quality(empty_docs, fit_quality_model(empty_docs, labels)).isEmpty()
    assert (
        learn_term_weights(empty_docs, labels)
        == learn_term_weights(docs, make_df(spark, [(1, 1)], LABELS_SCHEMA))
        == {}
    )
    assert_same_rows(score_toxicity(docs, Lexicon({}, ())), [(1, 0.0, 0, 1)])
    assert score_toxicity(empty_docs, Lexicon({"a": 1})).isEmpty()


@pytest.mark.parametrize(
    "disguise",
    [
        *[
            "LOSERS",
            "l0s3r5",
            "1osers",
            "lo$er$",
            "lоsеrs",
            "ｌｏｓｅｒｓ",
            "lósèrs",
            "los\u200bers",
        ],
        *["(losers)", "losers!!", "losers$$$", "𝐥𝐨𝐬𝐞𝐫𝐬"],
    ],
)
def test_obfuscated_spellings_normalize_to_plain_word(disguise):
    assert fold_words(disguise) == fold_words("losers")


@pytest.mark.parametrize(
    ("text", "matches"),
    [
        ("you id!ot, you $tupid tr@sh", 3),
        ("trash trash trash", 3),
        ("idiotic", 1),
        ("idiots", 1),
        ("trashy oxymoron stupidity", 0),
        ("the tr4sh can is full", 0),
        ("trash in the trash-can", 1),
        ("shut\n up", 1),
    ],
)
def test_terms_match_whole_words_stems_and_phrases_unless_allowlisted(text, matches):
    terms = {
        "idiot*": 1,
        "idiots": 2,
        "trash": 0.5,
        "stupid": 1,
        "moron": 1,
        "shut up": 1,
    }
    assert Lexicon(terms).rate(text)[1] == matches


def test_toxicity_score_depends_on_term_weight_and_text_length():
    lexicon = Lexicon({"idiot*": 1, "idiots": 3})
    assert lexicon.rate("idiots " + "fine " * 199)[0] == pytest.approx(0.5)
    assert lexicon.rate("idiot " + "fine " * 199)[0] == pytest.approx(0.25)
    with pytest.raises(ValueError):
        Lexicon({"a": -1})


def test_learned_terms_detect_obfuscated_insults_in_held_out_texts(spark):
    rng = random.Random(3)

    def make_text(doc_id):
        insults = ["numbskull", "nitwit"] if doc_id < 300 else ["NUMB$KULL", "n1tw1t"]
        return random_text(rng, 80) + f" {rng.choice(insults)}" * 3 * (doc_id % 8 == 0)

    docs = documents(spark, [(doc_id, make_text(doc_id)) for doc_id in range(400)])
    labels = make_df(
        spark, [(doc_id, int(doc_id % 8 == 0)) for doc_id in range(300)], LABELS_SCHEMA
    )
    scores = score_toxicity(docs, Lexicon(learn_term_weights(docs, labels)))
    assert_same_rows(
        scores.filter("score >= 0.3").select("doc_id"), zip(range(0, 400, 8))
    )


def test_near_duplicates_of_toxic_text_do_not_add_benign_terms(spark):
    rng = random.Random(4)
    toxic_text = random_text(rng, 150) + " nitwit" * 4
    texts = [random_text(rng, 80) + " nitwit" * 3 * (n % 10 == 0) for n in range(400)]
    texts += [replace_random_words(rng, toxic_text, 2) for _ in range(200)]
    labels = make_df(
        spark,
        [(n, int("nitwit" in text)) for n, text in enumerate(texts)],
        LABELS_SCHEMA,
    )
    terms = learn_term_weights(documents(spark, enumerate(texts)), labels)
    assert set(terms) == {"nitwit", "nitwi*", "nitwit*"}


def test_toxic_term_is_learned_despite_rare_use_in_long_clean_texts(spark):
    rng = random.Random(5)
    toxic_texts = [random_text(rng, 80) + " nitwit" * 3 for _ in range(10)]
    clean_texts = [random_text(rng, 3_000) + " nitwit" for _ in range(20)] + [
        random_text(rng, 80) for _ in range(80)
    ]
    docs = documents(spark, enumerate([*toxic_texts, *clean_texts, *EDGE_CASE_TEXTS]))
    labels = docs.select(
        "doc_id", (docs["doc_id"] < len(toxic_texts)).cast("int").alias("label")
    )
    scores = score_toxicity(docs, Lexicon(learn_term_weights(docs, labels)))
    assert_same_rows(
        scores.filter("score >= 0.3").select("doc_id"), zip(range(len(toxic_texts)))
    )


def test_labelled_texts_without_words_yield_no_terms(spark):
    docs = documents(spark, [(0, "..."), (1, " ")])
    assert (
        learn_term_weights(docs, make_df(spark, [(0, 0), (1, 1)], LABELS_SCHEMA)) == {}
    )


def test_toxicity_handles_edge_case_rows(spark):
    text_with_toxic_suffix = "fine " * 50_000 + "nitwit " * 1_000
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "nitwit"),
        (7, text_with_toxic_suffix),
        (7, text_with_toxic_suffix),
    ]
    scores = score_toxicity(documents(spark, rows), Lexicon({"nitwit": 1}))
    assert_same_rows(
        scores.selectExpr("doc_id", "n_matches", "score > 0.3"),
        [(n, 0, False) for n in range(len(EDGE_CASE_TEXTS))]
        + [(None, 1, True), *[(7, 1_000, True)] * 2],
    )
