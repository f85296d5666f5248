"""A five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output and the directory containing the
corpus tables. All stages except the last preserve their input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clicktide.llm.decontamination import find_contamination
from clicktide.llm.jaccard_join import cluster_near_duplicates
from clicktide.llm.line_dedup import remove_repeated_lines
from clicktide.llm.queries import (
    DECISION_THRESHOLD,
    read_corpus_table,
    train_lexicon,
    build_packing_plan,
)
from clicktide.llm.support.scratch import Materializer, lasting_table, scratch_tables
from clicktide.llm.toxicity import toxicity_column


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the trained lexicon classifies as toxic. Null and empty texts are kept."""
    return docs.filter(
        toxicity_column(spark, train_lexicon(spark, sf_dir))["score"]
        < DECISION_THRESHOLD
    )


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that appear in an earlier document, and drop documents left empty.

    Texts that were already null or empty are kept. ``n_chars``, if present, is updated to match.
    """
    passthrough_cols = [docs[f"`{name}`"] for name in docs.columns if name != "text"]
    wrapped = docs.select("doc_id", "text", F.struct(*passthrough_cols).alias("others"))
    deduplicated = remove_repeated_lines(wrapped, count_as="n_cut").filter(
        "n_cut = 0 OR text != ''"
    )
    columns = {name: F.col("others")[name] for name in docs.columns} | {
        "text": F.col("text")
    }
    if "n_chars" in columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        columns["n_chars"] = F.when(F.col("n_cut") > 0, length).otherwise(
            columns["n_chars"]
        )
    return deduplicated.select(
        *(column.alias(name) for name, column in columns.items())
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID in each near-duplicate cluster. Texts without words never match.

    Among rows that share an ID, the one whose text sorts first is kept. Rows with a null ID are
    dropped because later stages could not reference them.
    """
    canonical_ids = (
        cluster_near_duplicates(docs).filter("doc_id = component_id").select("doc_id")
    )
    canonical_docs = docs.select("doc_id", F.struct("*").alias("row")).join(
        canonical_ids, "doc_id", "left_semi"
    )
    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy("row.text"))
    return (
        canonical_docs.withColumn("place", row_number)
        .filter("place = 1")
        .select("row.*")
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a benchmark passage, and all rows with the same ID (null-safe)."""
    contamination = find_contamination(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )
    contaminated_ids = contamination.filter("contaminated").select("doc_id")
    return docs.join(
        contaminated_ids,
        docs["doc_id"].eqNullSafe(contaminated_ids["doc_id"]),
        "left_anti",
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a sequence. A null text becomes one EOS token."""
    return build_packing_plan(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", cut_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing to Parquet between stages.

    Each intermediate table is deleted as soon as the next is written, so at most two copies of the
    corpus are on disk at a time.
    """
    return _run_stages(spark, sf_dir, STAGES, lasting_table)


def _run_stages(
    spark: SparkSession, sf_dir: str, stages: list, write_output: Materializer
) -> DataFrame:
    if not stages:
        return read_corpus_table(spark, sf_dir, "documents")
    *upstream_stages, (_, stage) = stages
    with scratch_tables(spark) as write_scratch:
        return write_output(
            stage(
                spark,
                _run_stages(spark, sf_dir, upstream_stages, write_scratch),
                sf_dir,
            )
        )
