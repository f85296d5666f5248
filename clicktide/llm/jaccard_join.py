"""Exact Jaccard similarity self-join on word shingles, reported as connected components.

The join itself uses count-vector R-trees (:mod:`clicktide.llm.count_tree`). This module partitions
the documents across trees of bounded size without losing any match:

1. Prefix filtering: similar sets share a shingle in their prefixes (their few rarest shingles).
   Most documents have only unique shingles there and are pruned. Identical sets are deduplicated.
2. Blocking: sets that share a prefix shingle form a block, keyed by their minimum set id. A set is
   excluded if it has too few shingles left after that one to match even the smallest of them, so
   boilerplate shared by many dissimilar documents does not create a block.
3. Tiling: a large block is split into tiles. A few pivots are replicated to every tile, so that a
   large cluster of near-duplicates is connected without comparing tiles pairwise.
4. Residual pass: only members outside a block's largest component probe the trees of all its tiles.
"""

from __future__ import annotations

import hashlib
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktide.llm.count_tree import CountTreeJoin
from clicktide.llm.support.arrays import lengths_to_bounds
from clicktide.llm.support.counting import CHUNK_BYTES, ChunkedCorpus
from clicktide.llm.support.scratch import Materializer, lasting_table, scratch_tables
from clicktide.llm.support.tasks import Columns, rows_to_columns, map_groups, text_bytes
from clicktide.llm.support.words import Words, shingle_hashes
from clicktide.operators.graphs import connected_components, relabel_nodes
from clicktide.operators.skew import hash_salt, salted_join

_NUM_PIVOTS = 8
# Tile capacity is measured in slots. Each document takes one slot, plus one more per this many
# shingles.
_SHINGLES_PER_SLOT = 4_000


def cluster_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    percent: int = 75,
    tile_places: int = 400,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Return (doc_id, n_shingles, component_id) per row, labeling components by their minimum id.

    Words are split on ASCII whitespace, lowercased (A to Z only) and compared by 64-bit hash. A
    text's shingle set is its distinct ``width``-word n-grams, or a single shingle if it is shorter.
    Two sets match if their intersection is at least ``percent`` percent of their union.

    A null or blank text has an empty set and matches nothing. A row with a null id also matches
    nothing and gets a null component. Rows with the same id are all reported, in one component.
    """
    if width < 1 or tile_places < 1 or not 0 < percent <= 100:
        raise ValueError(
            "width and tile_places must be positive, and percent from 1 to 100"
        )
    with scratch_tables(docs.sparkSession) as materialize:
        corpus = ChunkedCorpus(
            docs.select("doc_id", text_bytes()), materialize, chunk_bytes
        )
        profiles = materialize(
            corpus.map_with_totals(
                [corpus.count(partial(_count_shingles, width))],
                partial(_profile_shingle_sets, width, percent),
                "doc_id long, n_shingles long, digest binary, prefix array<long>, shingles binary",
            )
        )
        canonical_ids = materialize(
            _find_canonical_ids(
                profiles.filter("doc_id IS NOT NULL AND digest IS NOT NULL")
            )
        )
        sets = materialize(_deduplicate_sets(profiles, canonical_ids))
        members = materialize(
            _assign_tiles(
                materialize(_build_candidate_blocks(sets, percent)), tile_places
            )
        )

        edges = _join_with_count_trees(_build_tile_groups(members), sets, percent)
        components = materialize(
            _find_components(edges.unionByName(_build_same_id_edges(canonical_ids)))
        )
        labels = relabel_nodes(
            canonical_ids.selectExpr("doc_id", "original AS name"), components, "name"
        )
        split_members = members.filter("tiles > 1").withColumn(
            "class_id", F.col("doc_id")
        )
        if not split_members.isEmpty():
            groups = _build_residual_groups(
                materialize(relabel_nodes(split_members, components, "class_id")),
                tile_places,
                materialize,
            )
            residual_edges = materialize(_join_with_count_trees(groups, sets, percent))
            if not residual_edges.isEmpty():
                labels = relabel_nodes(labels, _find_components(residual_edges), "name")

        return lasting_table(
            profiles.join(labels.distinct(), "doc_id", "left").select(
                "doc_id",
                "n_shingles",
                F.coalesce("name", "doc_id").alias("component_id"),
            )
        )


def _build_shingle_sets(rows: pa.RecordBatch, width: int) -> list[np.ndarray]:
    sets = []
    for words in Words(rows["text"].to_pylist()).by_text():
        hashes = np.sort(shingle_hashes(words, width))
        sets.append(np.append(hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]))
    return sets


def _count_shingles(width: int, rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    return np.unique(
        np.concatenate(_build_shingle_sets(rows, width)), return_counts=True
    )


def _profile_shingle_sets(
    width: int, percent: int, rows: pa.RecordBatch, totals: list[np.ndarray]
) -> Columns:
    """Return each set's size, plus its digest, prefix and shingles if a prefix shingle is shared."""
    sets = _build_shingle_sets(rows, width)
    _, key_indices = np.unique(np.concatenate(sets), return_inverse=True)
    freqs_by_set = np.split(
        totals[0][key_indices], lengths_to_bounds([len(s) for s in sets])[1:]
    )
    profiles = []
    for shingles, doc_freqs in zip(sets, freqs_by_set):
        prefix_length = len(shingles) * (100 - percent) // 100 + 1
        num_unique = np.count_nonzero(doc_freqs == 1)
        if num_unique >= min(prefix_length, len(shingles)):
            profiles.append((len(shingles), None, None, None))
            continue
        prefix = shingles[
            np.argsort(doc_freqs, kind="stable")[num_unique:prefix_length]
        ].view(np.int64)
        digest = hashlib.blake2b(shingles, digest_size=16).digest()
        profiles.append((len(shingles), digest, prefix, shingles.tobytes()))
    return rows["doc_id"], *rows_to_columns(profiles, 4)


def _find_canonical_ids(profiles: DataFrame) -> DataFrame:
    """Return (doc_id, digest, original), where ``original`` is the minimum id with the same set."""
    digests = profiles.select("doc_id", "digest")
    min_ids = digests.groupBy("digest").agg(F.min("doc_id").alias("original"))
    return salted_join(digests, min_ids, ["digest"], spread_by="doc_id").distinct()


def _deduplicate_sets(profiles: DataFrame, canonical_ids: DataFrame) -> DataFrame:
    canonical_docs = canonical_ids.filter("doc_id = original")
    sets = profiles.join(canonical_docs, ["doc_id", "digest"], "left_semi")
    return sets.dropDuplicates(["doc_id", "digest"]).withColumn(
        "set_id", F.monotonically_increasing_id()
    )


def _build_same_id_edges(canonical_ids: DataFrame) -> DataFrame:
    """Return edges between the canonical ids of different texts that share a ``doc_id``."""
    ids_by_doc = canonical_ids.groupBy("doc_id").agg(
        F.collect_set("original").alias("ids")
    )
    return ids_by_doc.filter("size(ids) > 1").selectExpr(
        "explode(ids) AS src", "array_min(ids) AS dst"
    )


def _find_components(edges: DataFrame) -> DataFrame:
    return connected_components(edges).select("node", "component")


def _build_candidate_blocks(sets: DataFrame, percent: int) -> DataFrame:
    """Group sets into candidate blocks by prefix shingle.

    Matching sets both pass the size filter at their rarest common shingle, so they share a block.
    """
    set_stats = sets.selectExpr(
        "set_id",
        "doc_id",
        "n_shingles",
        f"1 + n_shingles DIV {_SHINGLES_PER_SLOT} AS places",
        f"n_shingles * {100 - percent} DIV 100 + 1 - size(prefix) AS n_own",
        "prefix",
    )
    member_cols = set_stats.drop("prefix").columns
    postings = set_stats.select(
        *member_cols, F.posexplode("prefix").alias("n_rarer", "shingle")
    )
    shingle_stats = postings.groupBy("shingle").agg(
        F.min("set_id").alias("block"),
        F.min("n_shingles").alias("least"),
        F.count("*").alias("n"),
    )
    max_overlap = F.col("n_shingles") - F.col("n_own") - F.col("n_rarer")
    min_union = F.col("n_shingles") + F.col("least") - max_overlap
    return (
        salted_join(
            postings, shingle_stats.filter("n > 1"), ["shingle"], spread_by="set_id"
        )
        .filter(100 * max_overlap >= percent * min_union)
        .select("block", *member_cols)
        .distinct()
    )


def _assign_tiles(members: DataFrame, tile_places: int) -> DataFrame:
    """Add each block's size, tile count and two preferred pivots, dropping singleton blocks.

    The smallest set and the set with the fewest unique shingles tend to match the most members.
    """
    block_stats = members.groupBy("block").agg(
        F.count("*").alias("members"),
        _num_splits(tile_places).alias("tiles"),
        F.min(F.struct("n_shingles", "set_id"))["set_id"].alias("smallest"),
        F.min(F.struct("n_own", "set_id"))["set_id"].alias("plainest"),
    )
    return salted_join(
        members, block_stats.filter("members > 1"), ["block"], spread_by="set_id"
    )


def _build_tile_groups(members: DataFrame) -> DataFrame:
    """Build one self-join group per tile, containing its members and its block's pivots."""
    is_sampled = hash_salt("set_id", F.col("members")) < _NUM_PIVOTS
    is_pivot = is_sampled | F.col("set_id").isin(F.col("smallest"), F.col("plainest"))
    tiles = F.when(is_pivot, _all_buckets("tiles")).otherwise(
        F.array(_hash_bucket("tiles"))
    )
    return members.withColumn("tile", F.explode(tiles)).selectExpr(
        "block",
        "tile",
        "0 batch",
        "set_id",
        "doc_id class_id",
        "true probes",
        "true indexed",
    )


def _build_residual_groups(
    members: DataFrame, tile_places: int, materialize: Materializer
) -> DataFrame:
    """Pair each tile with each batch of the members outside their block's largest component."""
    largest_components = (
        members.groupBy("block", "class_id")
        .count()
        .groupBy("block")
        .agg(F.max(F.struct("count", "class_id"))["class_id"].alias("largest"))
    )
    residuals = materialize(
        salted_join(members, largest_components, ["block"], "set_id").filter(
            "class_id != largest"
        )
    )
    batch_counts = residuals.groupBy("block").agg(
        _num_splits(tile_places).alias("batches")
    )
    probe_side = salted_join(residuals, batch_counts, ["block"], "set_id").withColumns(
        {
            "tile": F.explode(_all_buckets("tiles")),
            "batch": _hash_bucket("batches"),
            "probes": F.lit(True),
        }
    )
    build_side = salted_join(members, batch_counts, ["block"], "set_id").withColumns(
        {
            "tile": _hash_bucket("tiles"),
            "batch": F.explode(_all_buckets("batches")),
            "probes": F.lit(False),
        }
    )
    return probe_side.unionByName(build_side, allowMissingColumns=True).selectExpr(
        "block",
        "tile",
        "batch",
        "set_id",
        "class_id",
        "probes",
        "NOT probes AS indexed",
    )


def _join_with_count_trees(
    groups: DataFrame, sets: DataFrame, percent: int
) -> DataFrame:
    """Return just enough (src, dst) edges between components to connect each group's matches."""

    def join_tile(tile: pa.Table) -> Columns:
        initial_labels = tile["class_id"].to_numpy()
        shingles = [
            np.frombuffer(buffer, np.uint64) for buffer in tile["shingles"].to_pylist()
        ]
        tree = CountTreeJoin(shingles, initial_labels, percent)
        tree.join(
            *(np.flatnonzero(tile[role].to_numpy()) for role in ("probes", "indexed"))
        )
        is_relabeled = initial_labels != tree.classes
        return initial_labels[is_relabeled], tree.classes[is_relabeled]

    with_shingles = groups.join(sets.select("set_id", "shingles"), "set_id")
    return map_groups(
        with_shingles, ["block", "tile", "batch"], join_tile, "src long, dst long"
    )


def _num_splits(tile_places: int) -> Column:
    return F.ceil(F.sum("places") / tile_places).cast("int")


def _hash_bucket(count_col: str) -> Column:
    return F.pmod(F.xxhash64("block", "set_id"), F.col(count_col)).cast("int")


def _all_buckets(count_col: str) -> Column:
    return F.sequence(F.lit(0), F.col(count_col) - 1)
