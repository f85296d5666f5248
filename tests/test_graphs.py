"""Test the graph algorithms against pure-Python reference implementations."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from clicktide.operators import graphs
from clicktide.operators.navigation import checkout_probability, followed_links
from clicktide.operators.sessions import IDLE_GAP_MS
from clicktide.operators.tallies import enrich_events
from clicktide.operators.users import linked_visitors
from tests.odd_data import generate_edge_case_events
from tests.support import assert_same_rows, event, make_df, to_tuples

EDGES_SCHEMA = "src string, dst string, weight bigint"


@pytest.fixture(scope="module")
def edges():
    """Return a random graph with a hub, a chain ending in a dangling node, and an unreachable cycle."""
    rng = random.Random(1)
    pages = ["", "/～", "/😀", *(f"/{number}" for number in range(30))]
    pairs = {(rng.choice(pages), rng.choice(pages)) for _ in range(70)}
    pairs |= {("/home", page) for page in pages[:12]} | {
        ("/～", "/tie"),
        ("/😀", "/tie"),
    }
    pairs |= set(
        pairwise(["/3", "/home", *(f"/list?page={number}" for number in range(7))])
    )
    pairs |= set(pairwise(["/lost", "/found", "/lost", "/1"]))
    return [(src, dst, rng.randint(1, 9)) for src, dst in sorted(pairs) if src != dst]


def test_followed_links_use_only_internal_referrers(spark):
    site = "https://shop.example"
    referrers = [
        f"{site}/a",
        f"{site}/a",
        f"{site}/",
        f"{site}/b",
        site,
        f"{site}.test/a",
        None,
    ]
    rows = [
        event(None, None, url, referrer=referrer)
        for referrer in referrers
        for url in ("/b", None)
    ]
    assert_same_rows(
        followed_links(make_df(spark, rows), site), [("/a", "/b", 2), ("/", "/b", 1)]
    )


def test_hub_is_sharded_without_losing_edges(spark, edges):
    edges_df = make_df(spark, edges, EDGES_SCHEMA)
    with graphs.indexed(
        graphs.node_weights(edges_df), edges_df, shard_edges=4
    ) as graph:
        assert graph.nodes.filter("node = '/home'").first()["shards"] == 4
        messages_df = graph.send(graph.nodes, F.col("node")).join(graph.nodes, "id")
        assert_same_rows(messages_df.select("message", "node", "weight"), edges)


def test_page_rank(spark, edges):
    weight_in, weight_out = Counter(), Counter()
    for src, dst, weight in edges:
        weight_out[src] += weight
        weight_in[dst] += weight
    nodes = weight_in.keys() | weight_out.keys()
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(20):
        dangling_mass = sum(scores[node] for node in nodes if not weight_out[node])
        contributions = dict.fromkeys(nodes, dangling_mass / len(nodes))
        for src, dst, weight in edges:
            contributions[dst] += scores[src] * weight / weight_out[src]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
        }
    assert_same_rows(
        graphs.page_rank(make_df(spark, edges, EDGES_SCHEMA)),
        [(node, scores[node], weight_in[node], weight_out[node]) for node in nodes],
    )


@pytest.mark.parametrize("start", ["/home", "/not-linked"])
def test_shortest_paths(spark, edges, start):
    visited = {start: (0, None)}
    for distance in range(len(edges)):
        for src, dst, _ in edges:
            if src in visited and visited[src][0] == distance:
                visited.setdefault(dst, (distance + 1, src))
    nodes = {start, *(node for edge in edges for node in edge[:2])}
    assert_same_rows(
        graphs.shortest_paths(make_df(spark, edges, EDGES_SCHEMA), start),
        [(node, *visited.get(node, (None, None))) for node in nodes],
    )


def test_each_bfs_level_writes_only_its_frontier(spark):
    chain = [
        (f"/{n}", f"/{target}", 1) for n in range(14) for target in (n + 1, n // 2)
    ]
    paths_df = graphs.shortest_paths(make_df(spark, chain, EDGES_SCHEMA), "/0")
    assert_same_rows(
        paths_df.select("node", "distance"), [(f"/{n}", n) for n in range(15)]
    )
    assert (
        spark.read.parquet(
            *[f for f in paths_df.inputFiles() if "distance=" in f]
        ).count()
        == 15
    )


def test_checkout_probability(spark):
    events = enrich_events(
        make_df(spark, generate_edge_case_events(random.Random(2), 800))
    )
    views = sorted(
        set(to_tuples(events.select("user_id", "ts_ms", "page_url").dropna()))
    )
    successors = defaultdict(list)
    for (user, ts_ms, url), (next_user, next_ts_ms, next_url) in pairwise(
        [*views, (None, 0, None)]
    ):
        same_session = next_user == user and next_ts_ms - ts_ms <= IDLE_GAP_MS
        successors[url].append(next_url if same_session else None)
    probs = {url: float("/checkout" in url) for url in successors}
    for _ in range(15):
        probs = {
            url: (
                1.0
                if "/checkout" in url
                else sum(probs.get(dst, 0) for dst in targets) / len(targets)
            )
            for url, targets in successors.items()
        }
    assert_same_rows(
        checkout_probability(events),
        [(url, len(successors[url]), probs[url]) for url in successors],
    )


def test_visitors_are_linked_transitively_but_not_through_public_ids(spark):
    chain = [f"chain-{number:02}" for number in random.Random(3).sample(range(40), 40)]
    user_ips = [
        (user, f"pair-{index}")
        for index, pair in enumerate(pairwise(chain))
        for user in pair
    ]
    user_ips += [(f"family-{number}", "sofa") for number in range(10)]
    user_ips += [(f"shopper-{number}", "kiosk") for number in range(10)] + [
        ("guest", "kiosk")
    ]
    user_ips += [("guest", f"pair-{index}") for index in range(10)]
    rows = [
        event(user, None, ip_address=ip, user_agent="browser")
        for user, ip in user_ips * 2
    ]
    rows += [
        event(user, None, ip_address="sofa", user_agent="")
        for user in ("", "alone", None)
    ]

    device_counts = Counter(user for user, _ in user_ips)
    components = {"chain": ("chain-00", 40), "family": ("family-0", 10)}
    assert_same_rows(
        linked_visitors(make_df(spark, rows)),
        [
            (user, *components.get(user.split("-")[0], (user, 1)), device_counts[user])
            for user in [*device_counts, "", "alone"]
        ],
    )
