"""A small dataset of edge cases. All rows, including the malformed ones, are synthetic."""

from __future__ import annotations

import itertools
import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from clicktide.functions.times import DAY_MS, HOUR_MS, MINUTE_MS
from clicktide.sources.dataset import SCHEMAS
from tests.support import make_arrow_table, to_json_dict, at

FIRST_MS = at("0001-01-01")
LAST_MS = at("9999-12-31 23:59:59.999")

# The last two values sort in opposite order by UTF-8 bytes and by UTF-16 code units.
USERS = [
    None,
    "",
    " ",
    "\t",
    "ann",
    "ann",
    "ann",
    "ANN",
    "ann ",
    "guest",
    "guest",
    "7",
    "～",
    "😀",
]
URLS = [
    *["/home", "/products", "/cart", "/checkout"] * 4,
    *[
        None,
        "",
        "/",
        "/HOME",
        "/homeware",
        "/cart?back=/home",
        "/checkout/cart",
        "/a|b",
        "/a_b",
    ],
    *[
        "/products/kites/red",
        "/products/kites/blue",
        "/products/lamps/tall",
        "/products//x?a/b#c",
    ],
    *[
        "/find?q=100%",
        "/find?q=kite&page=2",
        "/find?q=",
        "no-slash",
        "#top",
        "/～",
        "/😀",
    ],
    *[
        '/say "hi"\\',
        "/tab\tand\nbreak\r\x01\x1f\x7f",
        "/" + "long" * 500,
        '{"a": 1}',
        "[x",
    ],
]
REFERRERS = [
    *[None, "", "no url", "https://", "://odd.example", "ftp://É.example:1"],
    *["https://shop.example", "HTTP://SHOP.example:80/"],
    *[
        "https://shop.example/home",
        "https://shop.example/products",
        "https://shop.example/cart",
    ],
    *["https://shop.example.test/", "https://A.example?x", "https://b.example#y"],
]
AGENTS = [None, "", "CrawlBOT Mobile", "Tablet mobile", "MOBILE", "MOBİLE", "Desk"]
EVENT_TYPES = [
    None,
    "",
    "(none)",
    "page_view",
    "click",
    "CLICK",
    "search",
    "purchase",
    "purchase",
]
DURATIONS = [None, -5, -1, 0, 1, 2, 999, 1000, 1001, 60_000, 2**32 - 1, 2**63 - 1]

# Timestamps are an anchor plus an offset, so they fall on both sides of every job's time thresholds.
ANCHOR_TIMESTAMPS = [
    *map(
        at, ["2025-10-19 23:45", "2025-10-24", "2025-10-24 12:00", "2025-10-31 23:30"]
    ),
    *map(at, ["2025-11-02 05:30", "2025-11-03", "2025-11-09 23:59", "2025-11-10"]),
]
TIME_THRESHOLDS_MS = [
    0,
    0,
    MINUTE_MS,
    30 * MINUTE_MS,
    HOUR_MS,
    DAY_MS,
    7 * DAY_MS,
    30 * DAY_MS,
]
BOUNDARY_TIMESTAMPS = [
    None,
    -(2**63),
    FIRST_MS - 1,
    FIRST_MS,
    -1,
    0,
    LAST_MS,
    LAST_MS + 1,
    2**63 - 1,
]
BOUNDARY_TIMESTAMPS += [
    at("1582-10-10"),
    at("2025-03-09 07:00"),
    at("2025-03-09 02:30"),
]

EDGE_CASE_LINES = [
    *[
        "",
        "  \t ",
        "\r",
        "null",
        "not json",
        "{}",
        "[]",
        "{",
        '{"userId":"a",}',
        "{'userId':'q'}",
    ],
    '\x01 {"userId":12,"timestamp":" +1761264000000 ","duration":""}\r',
    '{"userId":true,"timestamp":1.761264E12,"duration":-0.9,"more":{"userId":["x"]}} trailing',
    '{"userId":"a",\r"userId":"b",\n"timestamp":1761264000000.7}{"userId":"c"}',
    '{"userid":"a","pageUrl":"\\u002fhome","timestamp":1761264000000}',
    '{"userId":"a","timestamp":"12.5"}',
    '{"userId":"a","timestamp":99999999999999999999}',
    '{"userId":{"id":1},"timestamp":1}',
    '{"userId":"a","timestamp":1,"duration":false}',
    '{"userId":"a","timestamp":1,"more":NaN}',
    '[{"userId":"z","timestamp":9}]',
    '{"userId":["early"],"userId":"a","timestamp":1761264000000}',
    '\ufeff{"userId":"marked","timestamp":1761264000000}',
]
COUNTERS = [
    *(value.to_bytes(8, signed=True) for value in (0, 1, 3, 3, 8, 800, -4, 2**40)),
    *[b"", b"12", b"+7", b"-2", b" 5", b"5\n", b"6.0", b"n/a", b"\xff\xfe", b"9" * 20],
]
STORED_DAYS = ["20241231", "20250101", "20251024", "20251103"]
DATE_STRINGS = [
    *["2024-12-31", "2025-01-01", "2025-10-24", "2025-11-03"] * 3,
    *[
        "2025-10-25",
        "0001-01-01",
        "9999-12-31",
        "0000-01-01",
        "2025-02-30",
        "2025-1-1",
        "20251024",
    ],
    *[None, "", " 2025-10-24", "2025-10-24\n", "yesterday"],
]
LIMIT_STRINGS = [
    None,
    "",
    "0",
    "1",
    "3",
    "007",
    "-1",
    "+2",
    "ten",
    "2147483647",
    "2147483648",
]
FUNNEL_STEPS = [
    *[
        ("gaps", -1, ""),
        ("gaps", 2, "100%"),
        ("gaps", 7, "?back="),
        ("gaps", 9, "/never"),
    ],
    *[
        ("nested", 0, "/products/kites/red"),
        ("nested", 1, "/products/kites"),
        ("unused", 0, "/y"),
    ],
]


def write_data_set(
    folder: Path, tables: dict[str, list], base: Path | None = None
) -> str:
    """Write the tables as Parquet, appended to the rows of the ``base`` dataset if given."""
    for name, schema in SCHEMAS.items():
        base_rows = pq.read_table(base / f"{name}.parquet").to_pylist() if base else []
        pq.write_table(
            make_arrow_table(base_rows + tables.get(name, []), schema),
            folder / f"{name}.parquet",
        )
    return str(folder)


def generate_edge_case_tables(seed: int = 1) -> dict[str, list]:
    """Generate rows for all tables. IDs are negative to avoid colliding with the sample data."""
    rng = random.Random(seed)
    return {
        "log_events": generate_edge_case_events(rng, 1500),
        "log_lines": _generate_log_lines(rng),
        "collector_requests": _generate_collector_requests(rng),
        "page_cells": _generate_page_cells(rng),
        "summary_cells": _generate_summary_cells(rng),
        "stats_requests": _generate_stats_requests(rng),
        "funnel_steps": FUNNEL_STEPS,
        "visitor_reviews": _generate_visitor_reviews(),
    }


def generate_edge_case_events(rng: random.Random, count: int) -> list[dict]:
    """Generate events with nulls, ties and extreme values, plus duplicates of 10% of them."""

    def random_timestamp() -> int | None:
        if rng.random() < 0.06:
            return rng.choice(BOUNDARY_TIMESTAMPS)
        return (
            rng.choice(ANCHOR_TIMESTAMPS)
            + rng.choice(TIME_THRESHOLDS_MS)
            + rng.choice([-1, 0, 0, 1])
        )

    events = [
        {
            "user_id": rng.choice(USERS),
            "event_type": rng.choice(EVENT_TYPES),
            "page_url": rng.choice(URLS),
            "referrer": rng.choice(REFERRERS),
            "ip_address": rng.choice([None, "", "10.0.0.1", "10.0.0.2", "::1"]),
            "user_agent": rng.choice(AGENTS),
            "ts_ms": random_timestamp(),
            "duration_ms": rng.choice(DURATIONS),
        }
        for _ in range(count)
    ]
    return [
        row | {"received_at": _random_arrival_time(rng)}
        for row in events + events[: count // 10]
    ]


def _random_arrival_time(rng: random.Random) -> datetime:
    return datetime(2025, 11, 10) + timedelta(hours=rng.randint(-48, 48))


def _generate_event_json(rng: random.Random, count: int) -> list[str]:
    events = generate_edge_case_events(rng, count)
    return [
        json.dumps(to_json_dict(row), ensure_ascii=rng.random() < 0.5) for row in events
    ]


def _generate_log_lines(rng: random.Random) -> list[tuple]:
    folders = [
        "2025/10/24",
        "2025/10/24",
        "2025/10/25",
        "2025/11/10",
        "1970/01/01",
        "../_misc",
    ]
    lines = _generate_event_json(rng, 500) + EDGE_CASE_LINES * 2
    rows = [
        (-index, rng.choice(folders), rng.choice(["a.json", "b.json"]), line)
        for index, line in enumerate(lines, 2)
    ]
    return [
        *rows,
        (-1, "2025/10/02", "blank.json", ""),
        (-9_999, "2025/10/03", "a", lines[-1]),
    ]


def _generate_collector_requests(rng: random.Random) -> list[tuple]:
    event_bodies = _generate_event_json(rng, 300) + EDGE_CASE_LINES
    batch_bodies = [
        "[\n" + ",".join(rng.choices(event_bodies, k=rng.randint(1, 5))) + "]"
        for _ in range(150)
    ]
    edge_case_bodies = [
        None,
        "[null]",
        "[1]",
        '["{}"]',
        "[[{}]]",
        " [ ] ",
        "[{}]",
        "[{},]",
        *EDGE_CASE_LINES,
    ]
    requests = [("event", body) for body in event_bodies] + [
        ("batch", body) for body in batch_bodies
    ]
    requests += itertools.product(["event", "batch", "health"], edge_case_bodies)
    return [
        (-index, _random_arrival_time(rng), *request)
        for index, request in enumerate(requests, 1)
    ]


def _generate_cells(
    rng: random.Random, row_keys: list[str], qualifiers: list[str]
) -> list[tuple]:
    return [
        (
            row_key,
            qualifier,
            write_ts,
            rng.choice([b"/home", b""] if qualifier == "url" else COUNTERS),
        )
        for row_key, qualifier in itertools.product(row_keys, qualifiers)
        for write_ts in rng.sample(range(-2, 5), rng.randint(0, 3))
    ]


def _generate_page_cells(rng: random.Random) -> list[tuple]:
    urls = sorted({url for url in URLS if url is not None})
    row_keys = [f"{day}_{url}" for day in STORED_DAYS for url in rng.sample(urls, 18)]
    return _generate_cells(
        rng,
        [*row_keys, "20251024", "20251024/home", "a=b/%_x", ""],
        ["pv", "PV", "url"],
    )


def _generate_summary_cells(rng: random.Random) -> list[tuple]:
    def sample_row_keys(*suffixes: str) -> list[str]:
        return [
            day + suffix
            for day in STORED_DAYS
            for suffix in rng.sample(suffixes, len(suffixes) - 1)
        ]

    table_specs = {
        "daily_stats": (
            [*STORED_DAYS, "20251340", "20251024_x"],
            ["pv", "uv", "avgDuration"],
        ),
        "hourly_stats": (
            sample_row_keys("00", "09", "12", "23", "24", "1"),
            ["pv", "uv", "totalEvents"],
        ),
        "user_retention": (
            sample_row_keys("_20251024", "_20251103", "_", ""),
            ["users"],
        ),
        "funnel_stats": (
            sample_row_keys("_0", "_1", "_2", "_3", "_4", "_01"),
            ["c", "url"],
        ),
        "scratch": (STORED_DAYS, ["pv"]),
        "page_stats": (["20251024_/in-the-wrong-dump"], ["pv", "url"]),
    }
    return [
        (name, *cell)
        for name, spec in table_specs.items()
        for cell in _generate_cells(rng, *spec)
    ]


def _generate_stats_requests(rng: random.Random) -> list[tuple]:
    routes = [
        "daily",
        "daily_range",
        "top_pages",
        "page_detail",
        "hourly",
        "retention",
        "funnel",
    ]
    return [
        (
            -index,
            route,
            *rng.choices(DATE_STRINGS, k=3),
            rng.choice(URLS),
            rng.choice(LIMIT_STRINGS),
        )
        for index, route in enumerate([*routes, "health"] * 80, 1)
    ]


def _generate_visitor_reviews() -> list[tuple]:
    verdicts = [
        ("ann", "script", 2),
        ("ann", "person", 1),
        ("", "script", 1),
        (None, "script", 1),
    ]
    verdicts += [
        ("7", None, 1),
        ("7", "script", 1),
        ("😀", "script", 1),
        ("nobody", "script", 1),
    ]
    return [
        (-index, user_id, verdict, datetime(2025, 12, day))
        for index, (user_id, verdict, day) in enumerate(verdicts, 1)
    ]
