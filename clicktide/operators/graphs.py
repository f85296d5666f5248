"""Iterative graph algorithms on a table of distinct (src, dst) edges.

Every iteration ends in a reliable checkpoint, which keeps query plans small and limits
recomputation after an executor loss to one iteration.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktide.operators.skew import hash_salt, salted_join
from clicktide.runtime import cached, checkpoint, materialize, create_work_folder

EDGES_PER_SHARD = 2_000
# AQE cannot coalesce partitions whose partitioning must be preserved, so small graphs use fewer.
_EDGES_PER_PARTITION = 100_000
# Number of BFS levels between prunings of the edges that point to visited nodes.
_PRUNE_INTERVAL_LEVELS = 6


@dataclass(frozen=True)
class Graph:
    """Nodes with numeric ids, and adjacency lists that are not reshuffled between iterations.

    The adjacency list of a high-degree node, such as a home page that links to a third of the
    site, is split into shards that are spread across partitions.

    Attributes:
        nodes: The input node rows, with their ``id`` and their number of ``shards``.
        lists: Adjacency lists as (id, shard, targets) rows.
    """

    nodes: DataFrame
    lists: DataFrame

    def send(self, senders: DataFrame, message: Column) -> DataFrame:
        """Return (id, weight, message) for the destination of each out-edge of ``senders``."""
        shard = F.expr("explode(sequence(0, shards - 1)) AS shard")
        outgoing = senders.filter("shards > 0").select(
            "id", message.alias("message"), shard
        )
        joined = self.lists.join(outgoing.hint("merge"), ["id", "shard"])
        # Lists are never empty. inline_outer avoids an inferred filter and its runtime Bloom filter.
        return joined.selectExpr("inline_outer(targets)", "message")


@contextmanager
def indexed(
    nodes: DataFrame, edges: DataFrame, shard_edges: int = EDGES_PER_SHARD
) -> Iterator[Graph]:
    """Build a :class:`Graph` from distinct ``node`` rows and (src, dst, weight) edges."""
    shard_counts = edges.groupBy(F.col("src").alias("node")).agg(
        F.ceil(F.count("*") / shard_edges).cast("int").alias("shards")
    )
    nodes = materialize(
        nodes.join(shard_counts, "node", "left").withColumn(
            "id", F.monotonically_increasing_id()
        )
    )
    # Both sides of these joins read directly from a shuffle, so AQE can split skewed partitions.
    indexed_edges = materialize(
        edges.join(nodes.selectExpr("node AS src", "id", "shards"), "src")
        .join(nodes.selectExpr("node AS dst", "id AS target"), "dst")
        .select(
            "id",
            hash_salt("target", F.col("shards")).alias("shard"),
            "target",
            "weight",
        )
    )
    max_partitions = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = min(
        max_partitions, indexed_edges.count() // _EDGES_PER_PARTITION + 2
    )
    adjacency_lists = (
        indexed_edges.repartition(num_partitions, "id", "shard")
        .groupBy("id", "shard")
        .agg(
            F.collect_list(F.struct(F.col("target").alias("id"), "weight")).alias(
                "targets"
            )
        )
        .sortWithinPartitions("id", "shard")
    )
    with cached(adjacency_lists):
        yield Graph(nodes, adjacency_lists)


def node_weights(edges: DataFrame) -> DataFrame:
    """Return (node, in_weight, out_weight), the weighted in- and out-degree of each node."""
    zero = F.lit(0).cast("bigint")
    endpoints = F.stack(F.lit(2), "dst", "weight", zero, "src", zero, "weight")
    return (
        edges.select(endpoints.alias("node", "in_weight", "out_weight"))
        .groupBy("node")
        .agg(
            F.sum("in_weight").alias("in_weight"),
            F.sum("out_weight").alias("out_weight"),
        )
    )


def page_rank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute weighted PageRank as (node, score, in_weight, out_weight); the scores sum to 1.

    Dangling nodes distribute their score across all nodes. All mass not propagated along an edge
    is therefore spread uniformly and can be tracked as a single scalar per iteration.
    """
    edges = materialize(edges)
    with indexed(node_weights(edges), edges) as graph:
        node_count = graph.nodes.count()
        aggregator = _MessageAggregator(graph)
        state, score = aggregator.idle, F.lit(1 / max(node_count, 1))
        for _ in range(iterations if node_count else 0):
            state = checkpoint(aggregator.step(state, score / F.col("out_weight")))
            propagated_mass = state.agg(F.sum("received")).first()[0]
            base_score = (1 - damping * propagated_mass) / node_count
            score = F.col("received") * damping + base_score
    return graph.nodes.join(state.select("id", score.alias("score")), "id").select(
        "node", "score", "in_weight", "out_weight"
    )


def absorption_probability(
    transitions: DataFrame, is_goal: Callable[[Column], Column], max_steps: int
) -> DataFrame:
    """Compute the probability that a random walk reaches a goal node within ``max_steps``.

    Returns (node, out_weight, chance) per start node. The walk follows the (src, dst, weight)
    transitions in proportion to their weight; a null ``dst`` terminates it.
    """
    transitions = materialize(transitions)
    nodes = (
        transitions.groupBy(F.col("src").alias("node"))
        .agg(F.sum("weight").alias("out_weight"))
        .withColumn("is_goal", is_goal(F.col("node")))
    )
    # Probabilities propagate backward from the goal nodes, so reverse the edges.
    reversed_edges = transitions.dropna(subset="dst").selectExpr(
        "dst AS src", "src AS dst", "weight"
    )
    probability = F.when(F.col("is_goal"), 1.0).otherwise(
        F.col("received") / F.col("out_weight")
    )
    with indexed(nodes, reversed_edges) as graph:
        aggregator = _MessageAggregator(graph, "is_goal")
        state = aggregator.idle
        for _ in range(max_steps):
            state = checkpoint(aggregator.step(state, probability))
    return graph.nodes.join(
        state.select("id", probability.alias("chance")), "id"
    ).select("node", "out_weight", "chance")


def shortest_paths(edges: DataFrame, start: str) -> DataFrame:
    """Return (node, distance, via) from ``start`` using breadth-first search with no depth limit.

    ``via`` is the predecessor on a shortest path, with ties broken by name. Unreachable nodes have
    nulls. Each level writes only newly discovered nodes, and the edge set is pruned periodically.
    """
    spark = edges.sparkSession
    edges = remaining_edges = materialize(edges.select("src", "dst"))
    levels_dir = create_work_folder(spark, "levels")
    discovered = spark.range(1).select(
        F.lit(start).alias("node"), F.expr("string(NULL) AS via")
    )
    recent_frontiers: list[DataFrame] = []
    for distance in itertools.count():
        level_path = (levels_dir / f"distance={distance}").path
        discovered.write.parquet(level_path)
        frontier = spark.read.schema("node string").parquet(level_path)
        if frontier.isEmpty():
            break
        recent_frontiers.append(frontier)
        visited = reduce(DataFrame.union, recent_frontiers)
        if len(recent_frontiers) == _PRUNE_INTERVAL_LEVELS:
            remaining_edges = materialize(
                remaining_edges.join(visited.toDF("dst"), "dst", "left_anti")
            )
            recent_frontiers = []
        discovered = (
            remaining_edges.join(frontier.toDF("src"), "src", "left_semi")
            .groupBy(F.col("dst").alias("node"))
            .agg(F.min("src").alias("via"))
            .join(visited, "node", "left_anti")
        )
    reachable = spark.read.schema("node string, distance int, via string").parquet(
        levels_dir.path
    )
    nodes = edges.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
    return nodes.join(reachable, "node", "full").select("node", "distance", "via")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component, size) for each node of an undirected graph, ignoring self-loops.

    A component's id is its smallest node. Uses randomised contraction (Bögeholz, Brand and
    Todor, 2020): each node merges into the neighbour, itself included, with the smallest hash. This
    removes a constant fraction of the nodes on average, so even a long chain takes a logarithmic
    number of iterations, and the graph never grows. The first iteration orders by name instead,
    which resolves star graphs centred on their smallest node in a single pass.
    """
    src, dst = F.col("src"), F.col("dst")
    symmetric_edges = F.stack(F.lit(2), src, dst, dst, src).alias("src", "dst")
    graph = materialize(edges.filter(src != dst).select(symmetric_edges).distinct())
    label_mappings = []
    for seed in itertools.count():
        hashes = [
            F.xxhash64(node, F.lit(seed)) if seed else F.lit(0) for node in (src, dst)
        ]
        sort_keys = [
            F.struct(node_hash, node.alias("node"))
            for node_hash, node in zip(hashes, (src, dst))
        ]
        label_mapping = materialize(
            graph.groupBy(src.alias("node")).agg(
                F.min(F.least(*sort_keys))["node"].alias("label")
            )
        )
        label_mappings.append(label_mapping)
        contracted = relabel_nodes(graph, label_mapping, "src", "dst")
        graph = materialize(contracted.filter(src != dst).distinct())
        if graph.isEmpty():
            break
    labels = label_mappings.pop()
    while label_mappings:
        labels = materialize(relabel_nodes(label_mappings.pop(), labels, "label"))
    components = labels.groupBy("label").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return salted_join(labels, components, ["label"], spread_by="node").drop("label")


def relabel_nodes(df: DataFrame, labels: DataFrame, *columns: str) -> DataFrame:
    """Map ``columns`` through (node, label) rows using salted joins; unmatched nodes are kept."""
    relabelled = df.withColumn("_row", F.xxhash64(*df.columns))
    for column in columns:
        joined = salted_join(
            relabelled, labels.toDF(column, "_label"), [column], "_row", "left"
        )
        relabelled = joined.withColumn(column, F.coalesce("_label", column)).drop(
            "_label"
        )
    return relabelled.select(df.columns)


class _MessageAggregator:
    """Sends a value along each edge, scaled by the edge weight, and sums the messages per node."""

    def __init__(self, graph: Graph, *passthrough_cols: str) -> None:
        columns = ["shards", "out_weight", *passthrough_cols]
        self.idle = graph.nodes.select("id", *columns, F.lit(0.0).alias("received"))
        self._graph = graph
        self._merged = [F.max(name).alias(name) for name in columns]
        self._merged.append(F.sum("received").alias("received"))

    def step(self, state: DataFrame, value: Column) -> DataFrame:
        messages = self._graph.send(state, value).selectExpr(
            "id", "message * weight AS received"
        )
        nodes_and_messages = self.idle.unionByName(messages, allowMissingColumns=True)
        return nodes_and_messages.groupBy("id").agg(*self._merged)
