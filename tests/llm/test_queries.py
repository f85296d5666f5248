"""Tests for the built-in corpus queries and the pipeline. All injected texts are synthetic."""

from __future__ import annotations

import random
import zlib

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from clicktide.llm import queries
from clicktide.queries.shared import get_reference_sql
from tests.llm.corpora import (
    DOCS_SCHEMA,
    documents,
    replace_random_words,
    reference_token_ids,
    random_text,
)
from tests.support import make_arrow_table, assert_same_rows

LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"


@pytest.fixture(scope="module")
def data_dir(sample_data):
    return str(sample_data / "sf0.01")


def read_rows(data_dir, table):
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def assign_fold(doc_id, n_folds):
    return zlib.crc32(str(doc_id).encode()) % n_folds


def write_corpus(corpus_dir, docs, labels=(), items=()):
    tables = {
        "documents": (docs, DOCS_SCHEMA),
        "labels": (labels, LABELS_SCHEMA),
        "benchmark": (items, "item_id bigint, text string"),
    }
    for name, (rows, schema) in tables.items():
        pq.write_table(make_arrow_table(rows, schema), corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


@pytest.mark.parametrize(
    "query",
    [queries.nearest_embeddings, queries.near_duplicate_groups, queries.archived_pages],
)
def test_query_matches_reference_sql(spark, data_dir, query):
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings", "pages"):
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        expected = connection.sql(get_reference_sql(query))
        result = query(spark, data_dir)
        assert result.columns == expected.columns
        assert_same_rows(result, expected.fetchall())


@pytest.mark.parametrize(
    ("query", "label", "folds", "held_out"),
    [
        (queries.quality_scores, "quality", 5, 0),
        (queries.toxicity_scores, "toxic", 4, 2),
    ],
)
def test_classifier_is_accurate_on_held_out_fold_without_label_leakage(
    spark, data_dir, tmp_path, query, label, folds, held_out
):
    labels = read_rows(data_dir, "labels")
    held_out_labels = {
        row["doc_id"]: row[label]
        for row in labels
        if assign_fold(row["doc_id"], folds) == held_out
    }
    scores = query(spark, data_dir).collect()
    assert all(
        row.held_out == (assign_fold(row.doc_id, folds) == held_out) for row in scores
    )
    assert all(row.predicted == (row.score >= 0.3) for row in scores)
    assert sum(
        row.predicted == held_out_labels.get(row.doc_id) for row in scores
    ) > 0.92 * len(held_out_labels)

    flipped_labels = [
        row | {label: row[label] ^ (row["doc_id"] in held_out_labels)} for row in labels
    ]
    flipped_dir = write_corpus(
        tmp_path, read_rows(data_dir, "documents"), flipped_labels
    )
    assert_same_rows(query(spark, flipped_dir), scores)


def test_language_model_outperforms_baseline_on_held_out_fold(spark, data_dir):
    held_out_rows = (
        queries.language_model_scores(spark, data_dir).filter("held_out").collect()
    )
    assert {assign_fold(row.doc_id, 7) for row in held_out_rows} == {2}
    assert sum(row.score for row in held_out_rows) > sum(
        row.base_score for row in held_out_rows
    )


def test_stored_and_packed_token_ids_match_tokenizer(spark, data_dir):
    expected_stored = []
    expected_pieces = []
    total_tokens = 0
    for doc in sorted(read_rows(data_dir, "documents"), key=lambda doc: doc["doc_id"]):
        ids = np.array(reference_token_ids(doc["text"]), "<u4")
        expected_stored.append((doc["doc_id"], total_tokens, len(ids), zlib.crc32(ids)))
        for piece_index, piece in enumerate(np.split(ids, range(4096, len(ids), 4096))):
            expected_pieces.append(
                (
                    doc["doc_id"],
                    piece_index,
                    4096 * piece_index,
                    len(piece),
                    zlib.crc32(piece),
                )
            )
        total_tokens += len(ids)
    assert_same_rows(queries.stored_token_ids(spark, data_dir), expected_stored)
    packed_df = queries.packed_pieces(spark, data_dir)
    assert_same_rows(packed_df.drop("sequence_id", "offset"), expected_pieces)
    assert (
        packed_df.select("sequence_id").distinct().count() < 1.02 * total_tokens / 4096
    )


def test_long_lines_are_deduplicated_across_documents(spark, data_dir):
    def get_long_lines(docs):
        lines = (line for doc in docs for line in set(doc["text"].split("\n")))
        return sorted(line for line in lines if len(line.strip()) >= 50)

    remaining_lines = get_long_lines(
        queries.deduplicated_lines(spark, data_dir).collect()
    )
    assert remaining_lines == sorted(
        set(get_long_lines(read_rows(data_dir, "documents")))
    )


def test_flags_documents_containing_benchmark_items_with_few_false_positives(
    spark, data_dir
):
    items = [item["text"] for item in read_rows(data_dir, "benchmark")]
    docs = read_rows(data_dir, "documents")
    exact_match_ids = {
        doc["doc_id"] for doc in docs if any(item in doc["text"] for item in items)
    }
    flagged_rows = (
        queries.benchmark_overlaps(spark, data_dir).filter("contaminated").collect()
    )
    assert exact_match_ids and exact_match_ids <= {row.doc_id for row in flagged_rows}
    assert len(flagged_rows) <= 1.2 * len(exact_match_ids)


@pytest.fixture(scope="module")
def planted(tmp_path_factory):
    """Return a corpus directory, its document rows, and the IDs each filter stage must drop."""
    rng = random.Random(1)
    clean = [random_text(rng, 150) for _ in range(80)]
    item = random_text(rng, 30)
    toxic = {
        doc_id: f"{random_text(rng, 90)} nitwit nitwit nitwit"
        for doc_id in range(100, 110)
    }
    docs = [
        *enumerate(clean),
        *toxic.items(),
        (200, clean[0]),
        (201, f"{clean[1]}\nown line"),
    ]
    docs += [
        (300, replace_random_words(rng, clean[2], 2)),
        (400, f"{random_text(rng, 90)} {replace_random_words(rng, item, 1)}"),
    ]
    docs += [(500, None), (501, ""), (502, "twice"), (502, "twice"), (None, "no id")]
    labels = [(doc_id, 1, int(doc_id in toxic)) for doc_id in range(110)]
    corpus_dir = write_corpus(
        tmp_path_factory.mktemp("corpus"), docs, labels, [(1, item)]
    )
    return corpus_dir, docs, [set(toxic), {200}, {300, None}, {400}]


def test_each_stage_drops_expected_rows_and_preserves_schema(spark, planted):
    corpus_dir, rows, dropped_ids_by_stage = planted
    docs = documents(spark, rows).withColumn("n_chars", F.length("text").cast("long"))
    expected_dtypes = docs.dtypes
    expected_ids = {doc_id for doc_id, _ in rows}
    for (_, stage), dropped_ids in zip(corpus_pipeline.STAGES, dropped_ids_by_stage):
        docs = spark.createDataFrame(stage(spark, docs, corpus_dir).toArrow())
        expected_ids -= dropped_ids
        assert (
            docs.dtypes == expected_dtypes
            and {row.doc_id for row in docs.collect()} == expected_ids
        )
    assert docs.count() == len(expected_ids)
    assert_same_rows(
        docs.filter("doc_id = 201").select("text", "n_chars"), [("own line", 8)]
    )


def test_pipeline_packs_remaining_documents(spark, planted):
    corpus_dir, rows, dropped_ids_by_stage = planted
    texts = dict(rows) | {201: "own line"}
    assert_same_rows(
        corpus_pipeline.run(spark, corpus_dir).select("doc_id", "length"),
        [
            (doc_id, len(reference_token_ids(texts[doc_id])))
            for doc_id in set(texts).difference(*dropped_ids_by_stage)
        ],
    )


def test_pipeline_handles_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [])).isEmpty()
