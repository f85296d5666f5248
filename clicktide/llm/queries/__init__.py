"""Queries that run the corpus operators on full tables, as ``(spark, data_dir) -> DataFrame``.

The data directory contains ``documents`` (doc_id, text), ``labels`` (doc_id, quality, toxic),
``benchmark`` (item_id, text), ``embeddings`` (vec_id, embedding) and ``pages`` (page_id, url,
html), each stored as ``NAME.parquet``. A query's ``.sql`` file is its DuckDB equivalent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktide.llm import (
    decontamination,
    impact_search,
    jaccard_join,
    language_model,
    line_dedup,
    packing,
    quality,
    token_files,
    toxicity,
    warc,
)
from clicktide.llm.support.tokenizing import (
    TOKEN_ID_DTYPE,
    DocumentEncoder,
    get_vocabulary_path,
)
from clicktide.runtime import create_work_folder

# Classifiers predict label 1 for scores at or above this threshold.
DECISION_THRESHOLD = 0.3
VOCABULARY_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 1
SEQUENCE_LENGTH = 4096

# Maps each model to (number of folds, index of the fold held out from training).
_HELD_OUT_FOLDS = {"quality": (5, 0), "toxic": (4, 2), "language": (7, 2)}


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality with k-nearest neighbours, holding out one of five folds."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = quality.fit_quality_model(
        docs, _load_training_labels(spark, data_dir, "quality")
    )
    return _with_prediction(quality.score_quality(docs, model), "quality")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score toxicity with a lexicon trained on the labels, holding out one of four folds."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return _with_prediction(
        toxicity.score_toxicity(docs, train_lexicon(spark, data_dir)), "toxic"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbours of every 50th vector by quantized inner product."""
    vector = impact_search.quantize_vector(F.col("embedding"), scale=256).alias(
        "vector"
    )
    vectors = read_corpus_table(spark, data_dir, "embeddings").select("vec_id", vector)
    return impact_search.top_inner_products(
        vectors.filter("vec_id % 50 = 0"), vectors, k=5
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's five-word shingle count and the lowest id of its near-duplicates."""
    return jaccard_join.cluster_near_duplicates(
        read_corpus_table(spark, data_dir, "documents")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score log10 probabilities under a corpus trigram model, holding out one of seven folds."""
    held_out = _is_held_out("language")
    scores = language_model.score_texts(
        read_corpus_table(spark, data_dir, "documents"), ~held_out
    )
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives with deduplicated payloads, then read them back."""
    archives = warc.write_warc(
        read_corpus_table(spark, data_dir, "pages"), create_work_folder(spark, "warc")
    )
    return warc.read_warc(archives, strict=True).select(
        warc.extract_page_id("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        warc.extract_page_id("refers_to").alias("refers_to"),
    )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to range-coded token files and return their offsets and checksums."""
    output_dir = create_work_folder(spark, "tokens")
    docs = read_corpus_table(spark, data_dir, "documents")
    token_files.write_token_files(docs, _create_encoder(spark), output_dir)
    n_tokens = (
        (F.length("ids") / TOKEN_ID_DTYPE.itemsize).cast("long").alias("n_tokens")
    )
    return token_files.read_token_files(output_dir).select(
        "doc_id", "start", n_tokens, _ids_crc32()
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that appear in an earlier document and count the removed lines."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return line_dedup.remove_repeated_lines(docs, count_as="n_removed_lines")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the placement of each document piece in 4,096-token training sequences."""
    return build_packing_plan(read_corpus_table(spark, data_dir, "documents"))


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether and where each document contains a benchmark passage."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_contamination(docs, benchmark)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir`` with all its columns."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def train_lexicon(spark: SparkSession, data_dir: str) -> toxicity.Lexicon:
    """Train a toxicity lexicon on the labelled documents, excluding the held-out fold."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return toxicity.Lexicon(
        toxicity.learn_term_weights(
            docs, _load_training_labels(spark, data_dir, "toxic")
        )
    )


def build_packing_plan(docs: DataFrame) -> DataFrame:
    """Split and pack the documents, replacing each piece's token ids with a checksum."""
    pieces = packing.split_documents(
        docs, _create_encoder(docs.sparkSession), SEQUENCE_LENGTH
    )
    return packing.pack_pieces(
        pieces.select("*", _ids_crc32()).drop("ids"), SEQUENCE_LENGTH
    )


def _is_held_out(model_name: str) -> Column:
    num_folds, held_out_fold = _HELD_OUT_FOLDS[model_name]
    return F.crc32(F.col("doc_id").cast("string")) % num_folds == held_out_fold


def _load_training_labels(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    labels = read_corpus_table(spark, data_dir, "labels").filter(
        ~_is_held_out(label_col)
    )
    return labels.select("doc_id", F.col(label_col).alias("label"))


def _with_prediction(scores: DataFrame, model_name: str) -> DataFrame:
    predicted = (F.col("score") >= DECISION_THRESHOLD).cast("int").alias("predicted")
    held_out = _is_held_out(model_name).alias("held_out")
    return scores.select("doc_id", held_out, "score", predicted, *scores.columns[2:])


def _create_encoder(spark: SparkSession) -> DocumentEncoder:
    return DocumentEncoder(spark, get_vocabulary_path(VOCABULARY_FILE), EOS_TOKEN_ID)


def _ids_crc32() -> Column:
    return F.crc32("ids").alias("ids_crc32")
