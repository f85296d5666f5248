"""Check query results against hand-computed rows and expected schemas.

The expected rows are derived independently of the library and its SQL. All input data is synthetic.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

import pytest
from pyspark.sql.types import StructType

from clicktide.queries import all_queries
from tests.odd_data import write_data_set
from tests.support import assert_same_rows, at, event

T = at("2025-10-24")
HALF_HOUR = 1_800_000
HOUR = 3_600_000
DAY = 86_400_000
FRIDAY = "20251024"
SATURDAY = "20251025"
SUNDAY = "20251026"
MONDAY = "20251027"
ARRIVAL_TIME = datetime(2025, 10, 25)
STEP_USERS_SCHEMA = ", ".join(f"step{step}_users bigint" for step in range(4))
DAILY_METRICS_SCHEMA = "pv bigint, uv bigint, avg_duration bigint, total_events bigint"


def seen(user_id, offset_ms, page_url="/home", **fields):
    """Build an event timestamped `offset_ms` after the start of Friday."""
    return event(
        user_id, T + offset_ms, page_url, **{"received_at": ARRIVAL_TIME, **fields}
    )


def events(*rows):
    return {"log_events": list(rows)}


def encode_counter(value):
    return value.to_bytes(8, signed=True)


def make_request_tables(route, *requests):
    """Return the history tables plus a requests table with IDs starting at 1."""
    request_rows = [
        {"request_id": n, "route": route, **row} for n, row in enumerate(requests, 1)
    ]
    return HISTORY_TABLES | {"stats_requests": request_rows}


HISTORY_TABLES = {
    "summary_cells": [
        ("daily_stats", FRIDAY, "pv", 1, encode_counter(900)),
        ("daily_stats", FRIDAY, "pv", 2, encode_counter(258)),
        ("daily_stats", FRIDAY, "uv", 1, b"+300"),
        ("daily_stats", FRIDAY, "avgDuration", 1, b" 5"),
        ("daily_stats", SUNDAY, "pv", 1, b"12345678"),
        ("daily_stats", SUNDAY, "totalEvents", 1, encode_counter(-2)),
        ("hourly_stats", "2025102400", "pv", 1, encode_counter(200)),
        ("hourly_stats", "2025102423", "uv", 1, b"300"),
        ("user_retention", "20251024_20251024", "users", 1, encode_counter(300)),
        ("user_retention", "20251026_20251027", "users", 1, b""),
        ("funnel_stats", "20251024_0", "c", 1, encode_counter(3)),
        ("funnel_stats", "20251024_0", "url", 1, b"/home"),
        ("funnel_stats", "20251024_2", "c", 1, encode_counter(2)),
        ("funnel_stats", "20251026_1", "c", 1, encode_counter(0)),
        ("funnel_stats", "20251026_3", "c", 1, encode_counter(4)),
    ],
    "page_cells": [
        ("20251024_/b", "pv", 1, encode_counter(7)),
        ("20251024__a", "pv", 1, b"7"),
        ("20251024_", "url", 1, b""),
    ],
}
ON_FRIDAY, ON_SATURDAY, ON_SUNDAY = (
    {"date_text": f"2025-10-{day}"} for day in (24, 25, 26)
)
INVALID_DATE_PARAMS = {"date_text": "2025-02-30"}

# A gap of exactly 30 minutes continues a session; one more millisecond starts a new one.
VISIT_EVENTS = events(
    seen("a", 0, "/home"),
    seen("a", 0, "/home"),
    seen("a", HALF_HOUR, "/cart"),
    seen("a", 2 * HALF_HOUR + 1, "/x"),
    seen("b", 5, "/x"),
    seen("b", 5, "/home"),
    seen("", 0, None),
)
RETURN_VISIT_EVENTS = events(
    *[seen("a", day * DAY, "/cart") for day in (0, 1, 3)],
    seen("a", 1, "/b", event_type="purchase"),
    seen("b", DAY - 1, None),
    seen("b", 8 * DAY, None),
    seen(None, 2 * DAY),
)
PAGE_VIEWS = events(
    *[seen("a", 0, f"/{letter}") for letter in "abcdefghijk"],
    seen(None, 1, "/k", received_at=datetime(2025, 11, 1)),
    *[seen(None, DAY, url) for url in ("/a", "/a", "/a", "/b")],
)
TOP_TEN_PAGES = list(
    enumerate([("/k", 2), *((f"/{letter}", 1) for letter in "abcdefghi")], 1)
)

# Query name -> (input tables, expected schema, expected rows).
EXAMPLES = {
    "event_type_stats": (
        events(
            seen("a", 0, event_type="click", duration_ms=0),
            seen("a", 1, event_type="click", duration_ms=3),
            seen("a", 2, event_type="CLICK", duration_ms=0),
            seen("", 3, duration_ms=-1),
            seen(None, 4, event_type="click"),
        ),
        "day string, event_type string, events bigint, users bigint, avg_duration bigint,"
        " total_events bigint, share double",
        [
            (FRIDAY, "click", 2, 1, 1, 4, 0.5),
            (FRIDAY, "CLICK", 1, 1, 0, 4, 0.25),
            (FRIDAY, "(none)", 1, 1, None, 4, 0.25),
        ],
    ),
    "traffic_rollup": (
        events(
            seen("a", 3 * DAY - 1, duration_ms=5), seen("a", 3 * DAY, duration_ms=-1)
        ),
        "grain string, bucket string, pv bigint, uv bigint, avg_duration bigint",
        [
            ("hour", "2025102623", 1, 1, 5),
            ("hour", "2025102700", 1, 1, None),
            ("day", SUNDAY, 1, 1, 5),
            ("day", MONDAY, 1, 1, None),
            ("week", "20251020", 1, 1, 5),
            ("week", MONDAY, 1, 1, None),
            ("month", "202510", 2, 1, 5),
            ("all", "all", 2, 1, 5),
        ],
    ),
    "traffic_by_time_zone": (
        events(*[seen("a", at(f"2025-11-02 0{hour}:30") - T) for hour in (5, 6)]),
        "time_zone string, grain string, bucket string, pv bigint, uv bigint",
        [
            *[
                (zone, "day", "20251102", 2, 1)
                for zone in ("UTC", "Asia/Shanghai", "Asia/Kolkata")
            ],
            *[("UTC", "hour", hour, 1, 1) for hour in ("2025110205", "2025110206")],
            *[
                ("Asia/Shanghai", "hour", hour, 1, 1)
                for hour in ("2025110213", "2025110214")
            ],
            *[
                ("Asia/Kolkata", "hour", hour, 1, 1)
                for hour in ("2025110211", "2025110212")
            ],
            ("America/New_York", "day", "20251102", 2, 1),
            ("America/New_York", "hour", "2025110201", 2, 1),
        ],
    ),
    "hourly_traffic_alerts": (
        events(
            *[seen("a", hour * HOUR) for hour in range(4) for _ in range(12)],
            *[
                seen("a", DAY + h * HOUR)
                for h, pv in enumerate([3, 4, 36, 37])
                for _ in range(pv)
            ],
        ),
        "hour string, pv bigint, uv bigint, baseline double, alert string",
        [
            *[(f"{FRIDAY}{hour:02}", 12, 1, None, "none") for hour in range(4)],
            *[(f"{FRIDAY}{hour:02}", 0, 0, None, "none") for hour in range(4, 24)],
            ("2025102500", 3, 1, 12.0, "drop"),
            ("2025102501", 4, 1, 12.0, "none"),
            ("2025102502", 36, 1, 12.0, "none"),
            ("2025102503", 37, 1, 12.0, "spike"),
            *[(f"{SATURDAY}{hour:02}", 0, 0, 0.0, "none") for hour in range(4, 24)],
        ],
    ),
    "top_pages_per_day": (
        PAGE_VIEWS,
        "day string, rank int, url string, pv bigint, unique_users bigint, share double",
        [(FRIDAY, rank, url, pv, 1, pv / 12) for rank, (url, pv) in TOP_TEN_PAGES]
        + [(SATURDAY, 1, "/a", 3, 0, 0.75), (SATURDAY, 2, "/b", 1, 0, 0.25)],
    ),
    "stream_top_pages": (
        PAGE_VIEWS,
        "hour string, rank int, url string, pv bigint",
        [("2025102400", rank, url, pv) for rank, (url, pv) in TOP_TEN_PAGES]
        + [("2025102500", 1, "/a", 3), ("2025102500", 2, "/b", 1)],
    ),
    "trending_pages": (
        PAGE_VIEWS,
        "day string, rank int, url string, pv bigint, previous_pv bigint, gain bigint",
        [(FRIDAY, rank, url, pv, 0, pv) for rank, (url, pv) in TOP_TEN_PAGES]
        + [(SATURDAY, 1, "/a", 3, 1, 2)],
    ),
    "site_section_stats": (
        events(
            seen("a", 0, "/p//q/r?x/y"),
            seen("a", 0, "p#/z"),
            seen(None, 0, "/P"),
            seen("b", 0, ""),
        ),
        "day string, section string, depth int, pv bigint, unique_users bigint, pages bigint",
        [
            (FRIDAY, "/", 0, 4, 2, 4),
            (FRIDAY, "/p", 1, 2, 1, 2),
            (FRIDAY, "/P", 1, 1, 0, 1),
            (FRIDAY, "/p/q", 2, 1, 1, 1),
        ],
    ),
    "user_active_days": (
        events(
            *[
                seen("in", offset_ms)
                for offset_ms in (18 * DAY - 1, -4 * DAY, -4 * DAY)
            ],
            *[seen("out", offset_ms) for offset_ms in (18 * DAY, -4 * DAY - 1)],
        ),
        "user_id string, active_days array<string>, day_count int",
        [("in", ["20251020", "20251110"], 2)],
    ),
    "first_seen_retention": (
        RETURN_VISIT_EVENTS,
        "cohort_day string, day_offset int, cohort_users bigint, users bigint, rate double",
        [
            (FRIDAY, n, 2, users, users / 2)
            for n, users in enumerate([2, 1, 0, 1, 0, 0, 0, 0])
        ],
    ),
    "user_lifecycle": (
        RETURN_VISIT_EVENTS,
        "day string, uv bigint, new_users bigint, retained_users bigint, returning_users bigint,"
        " lapsed_users bigint",
        [
            (FRIDAY, 2, 2, 0, 0, 0),
            (SATURDAY, 1, 0, 1, 0, 1),
            (MONDAY, 1, 0, 0, 1, 0),
            ("20251101", 1, 0, 0, 1, 0),
        ],
    ),
    "user_summary": (
        RETURN_VISIT_EVENTS,
        "user_id string, first_day string, last_day string, active_days int, longest_streak int,"
        " events bigint, purchases bigint, pages bigint, top_url string",
        [
            ("a", FRIDAY, MONDAY, 3, 2, 4, 1, 2, "/cart"),
            ("b", FRIDAY, "20251101", 2, 1, 2, 0, 0, None),
        ],
    ),
    "retention_by_funnel_depth": (
        RETURN_VISIT_EVENTS,
        "day string, depth int, users bigint, back_next_day bigint, back_within_week bigint",
        [
            (FRIDAY, 2, 1, 1, 1),
            (FRIDAY, -1, 1, 0, 0),
            (SATURDAY, 2, 1, 0, 1),
            (MONDAY, 2, 1, 0, 0),
            ("20251101", -1, 1, 0, 0),
        ],
    ),
    "configured_funnels": (
        events(
            *[
                seen(user, 0, url)
                for user, url in zip("abcd", ["/x?100%", "/x", "/x", "/100"])
            ]
        )
        | {
            "funnel_steps": [
                ("f", 2, "/x"),
                ("f", 5, "100%"),
                ("f", 6, "/no"),
                ("g", 0, "?"),
            ]
        },
        "funnel string, day string, step int, url string, users bigint, rate double",
        [
            ("f", FRIDAY, 2, "/x", 3, 100.0),
            ("f", FRIDAY, 5, "100%", 1, 33.33),
            ("g", FRIDAY, 0, "?", 1, 100.0),
        ],
    ),
    "ordered_funnel": (
        events(
            *[
                seen("a", *view)
                for view in [(0, "/home"), (0, "/products"), (4, "/products")]
            ],
            *[
                seen("b", *view)
                for view in [(0, "/home"), (1, "/products"), (2, "/checkout")]
            ],
            *[seen("c", *view) for view in [(DAY - 1, "/home"), (DAY, "/products")]],
        ),
        "day string, step int, users bigint, avg_elapsed_ms bigint",
        [(FRIDAY, 0, 3, 0), (FRIDAY, 1, 2, 2)],
    ),
    "funnel_by_device": (
        events(
            seen("a", 0, "/cart", user_agent="Mobile TABLET"),
            seen("a", 0, "/x", user_agent="Other"),
            seen("a", 0, user_agent=""),
            seen("b", 0, None),
        ),
        f"day string, device string, pv bigint, uv bigint, {STEP_USERS_SCHEMA}",
        [
            (FRIDAY, "tablet", 1, 1, 1, 1, 1, 0),
            (FRIDAY, "desktop", 1, 1, 0, 0, 0, 0),
            (FRIDAY, "unknown", 2, 2, 1, 0, 0, 0),
        ],
    ),
    "funnel_by_traffic_source": (
        events(
            seen("a", 0, referrer="https://SHOP.example/x"),
            seen("a", 1, "/products", referrer="http://Z.example:80"),
            seen("a", 2, referrer="http://later.example"),
            seen("b", 0, None, referrer="no url"),
        ),
        f"day string, source string, users bigint, {STEP_USERS_SCHEMA}",
        [(FRIDAY, "z.example", 1, 1, 1, 0, 0), (FRIDAY, "(direct)", 1, 0, 0, 0, 0)],
    ),
    "purchase_attribution": (
        events(
            *[seen("a", 0, referrer=f"https://{host}.example") for host in "ba"],
            *[
                seen("a", 7 * DAY + delay_ms, event_type="purchase")
                for delay_ms in (0, 0, 1)
            ],
        ),
        "user_id string, ts_ms bigint, source string, touch_ts_ms bigint",
        [("a", T + 7 * DAY, "a.example", T), ("a", T + 7 * DAY + 1, "(direct)", None)],
    ),
    "abandoned_carts": (
        events(
            *[seen(user, 0, "/cart") for user in ("in time", "late", "never", "never")],
            seen("in time", DAY, "/checkout"),
            seen("late", DAY + 1, "/checkout/cart"),
            seen("never", -1, "/checkout"),
        ),
        "user_id string, day string, cart_events bigint, last_cart_ms bigint,"
        " next_checkout_ms bigint",
        [("late", FRIDAY, 1, T, T + DAY + 1), ("never", FRIDAY, 2, T, None)],
    ),
    "user_sessions": (
        VISIT_EVENTS,
        "user_id string, session_no int, start_ms bigint, end_ms bigint, events bigint,"
        " pages bigint, entry_url string, exit_url string, max_step int",
        [
            ("a", 1, T, T + HALF_HOUR, 3, 2, "/home", "/cart", 2),
            ("a", 2, T + HOUR + 1, T + HOUR + 1, 1, 1, "/x", "/x", None),
            ("b", 1, T + 5, T + 5, 2, 2, "/home", "/x", 0),
            ("", 1, T, T, 1, 0, None, None, None),
        ],
    ),
    "landing_and_exit_pages": (
        VISIT_EVENTS,
        "url string, views bigint, entries bigint, exits bigint, bounces bigint,"
        " bounce_rate double",
        [
            ("/home", 2, 2, 0, 0, 0.0),
            ("/cart", 1, 0, 1, 0, None),
            ("/x", 2, 1, 2, 1, 1.0),
        ],
    ),
    "page_transitions": (
        VISIT_EVENTS,
        "from_url string, to_url string, moves bigint, users bigint, share double",
        [("/home", "/cart", 1, 1, 0.5), ("/home", "/x", 1, 1, 0.5)],
    ),
    "search_term_stats": (
        events(
            seen("a", 0, "/find?q=kite&page=2"),
            seen("a", 1, "/find?q=kite"),
            seen("a", 2, "/products/kites/red"),
            seen("b", 0, "/find?q="),
            seen("b", HALF_HOUR + 1, "/products/kites/red"),
        ),
        "term string, searches bigint, users bigint, product_clicks bigint, searched_again bigint,"
        " exits bigint",
        [("kite", 2, 1, 1, 1, 0), ("", 1, 1, 0, 0, 1)],
    ),
    "collector_outcomes": (
        {
            "collector_requests": [
                (1, ARRIVAL_TIME, "batch", '[{"userId":" ","timestamp":0},{},{}]'),
                (2, ARRIVAL_TIME, "batch", "[]"),
                (3, ARRIVAL_TIME, "event", '{"userId":" ","timestamp":0}'),
            ]
        },
        "day string, endpoint string, outcome string, requests bigint, events bigint",
        [
            (SATURDAY, "batch", "accepted", 1, 1),
            (SATURDAY, "batch", "no_user", 1, 2),
            (SATURDAY, "batch", "empty", 1, 0),
            (SATURDAY, "event", "no_user", 1, 1),
        ],
    ),
    "arrival_delays": (
        events(seen("a", 0), seen("a", DAY - HOUR), seen(None, DAY + 1)),
        "day string, events bigint, clock_ahead bigint, over_an_hour bigint, over_a_day bigint,"
        " after_midnight bigint, longest_delay_ms bigint",
        [(FRIDAY, 2, 0, 1, 0, 2, DAY), (SATURDAY, 1, 1, 0, 0, 0, -1)],
    ),
    "stored_stats_audit": (
        HISTORY_TABLES,
        "day string, rule string, found bigint, bound bigint",
        [
            (FRIDAY, "visitors_within_views", 300, 258),
            (FRIDAY, "hours_add_up", 200, 258),
            (SUNDAY, "funnel_within_visitors", 4, 0),
            (SUNDAY, "funnel_narrows", 1, 0),
        ],
    ),
    "init_result_tables": (
        HISTORY_TABLES,
        "result_table string, row_key string, day string, detail string, pv bigint, users bigint",
        [
            ("daily_stats", FRIDAY, FRIDAY, "", 258, 300),
            ("daily_stats", SUNDAY, SUNDAY, "", 0x3132333435363738, 0),
            ("hourly_stats", "2025102400", FRIDAY, "00", 200, 0),
            ("hourly_stats", "2025102423", FRIDAY, "23", 0, 300),
            ("user_retention", "20251024_20251024", FRIDAY, FRIDAY, None, 300),
            ("user_retention", "20251026_20251027", SUNDAY, MONDAY, None, 0),
            ("funnel_stats", "20251024_0", FRIDAY, "0", None, 3),
            ("funnel_stats", "20251024_2", FRIDAY, "2", None, 2),
            ("funnel_stats", "20251026_1", SUNDAY, "1", None, 0),
            ("funnel_stats", "20251026_3", SUNDAY, "3", None, 4),
            ("page_stats", "20251024_/b", FRIDAY, "/b", 7, None),
            ("page_stats", "20251024__a", FRIDAY, "_a", 7, None),
            ("page_stats", "20251024_", FRIDAY, "", 0, None),
        ],
    ),
    "read_daily_stats": (
        make_request_tables("daily", ON_FRIDAY, ON_SATURDAY, INVALID_DATE_PARAMS),
        f"request_id bigint, status string, day string, {DAILY_METRICS_SCHEMA}",
        [
            (1, "ok", FRIDAY, 258, 300, 0, 0),
            (2, "not_found", SATURDAY, None, None, None, None),
            (3, "bad_request", None, None, None, None, None),
        ],
    ),
    "read_daily_range": (
        make_request_tables(
            "daily_range",
            {"start_text": "0001-01-01", "end_text": "2025-10-26"},
            {"start_text": "2025-10-26", "end_text": "2025-10-24"},
        ),
        f"request_id bigint, day string, {DAILY_METRICS_SCHEMA}, day_count bigint",
        [(1, FRIDAY, 258, 300, 0, 0, 2), (1, SUNDAY, 0x3132333435363738, 0, 0, -2, 2)],
    ),
    "read_top_pages": (
        make_request_tables(
            "top_pages",
            *[ON_FRIDAY | {"limit_text": text} for text in ("", "01", "0", "-1")],
        ),
        "request_id bigint, rank int, day string, url string, pv bigint",
        [
            (1, 1, FRIDAY, "/b", 7),
            (1, 2, FRIDAY, "_a", 7),
            (1, 3, FRIDAY, "", 0),
            (2, 1, FRIDAY, "/b", 7),
        ],
    ),
    "read_page_detail": (
        make_request_tables(
            "page_detail", *[ON_FRIDAY | {"url": url} for url in ("", "/B", None)]
        ),
        "request_id bigint, status string, day string, url string, pv bigint",
        [
            (1, "ok", FRIDAY, "", 0),
            (2, "not_found", FRIDAY, "/B", None),
            (3, "bad_request", None, None, None),
        ],
    ),
    "read_hourly_stats": (
        make_request_tables("hourly", ON_FRIDAY, ON_SATURDAY, INVALID_DATE_PARAMS),
        "request_id bigint, hour string, pv bigint, uv bigint, total_events bigint",
        [(1, "2025102400", 200, 0, 0), (1, "2025102423", 0, 300, 0)],
    ),
    "read_retention": (
        make_request_tables("retention", ON_FRIDAY, ON_SATURDAY, ON_SUNDAY),
        "request_id bigint, base_day string, active_day string, users bigint",
        [(1, FRIDAY, FRIDAY, 300), (3, SUNDAY, MONDAY, 0)],
    ),
    "read_funnel": (
        make_request_tables("funnel", ON_FRIDAY, ON_SUNDAY),
        "request_id bigint, step int, url string, users bigint, rate double",
        [
            (1, 0, "/home", 3, 100.0),
            (1, 2, None, 2, 66.67),
            (2, 1, None, 0, 100.0),
            (2, 3, None, 4, 0.0),
        ],
    ),
    "answer_stats_requests": (
        {
            "log_lines": [
                (1, "x", "f", f'{{"userId":"a","pageUrl":"/products","timestamp":{T}}}')
            ],
            "stats_requests": [
                (1, "funnel", "2025-10-24", None, None, None, None),
                (2, "top_pages", "2025-10-24", None, None, None, None),
                (3, "top_pages", "2025-10-24", None, None, None, "0"),
                (4, "daily_range", None, "2025-10-25", "2025-10-24", None, None),
                (5, "hourly", "2025-10-24", None, None, None, None),
                (6, "weekly", "2025-10-24", None, None, None, None),
                (7, "daily", "2025-10-25", None, None, None, None),
            ],
        },
        "request_id bigint, item_no int, route string, status string, row_key string, pv bigint,"
        " users bigint, avg_duration bigint, total_events bigint, rate double",
        [
            (1, 1, "funnel", "ok", "20251024_0", None, 1, None, None, 100.0),
            (1, 2, "funnel", "ok", "20251024_1", None, 1, None, None, 100.0),
            (2, 1, "top_pages", "ok", "20251024_/products", 1, 1, None, None, None),
            (3, 0, "top_pages", "empty", *[None] * 6),
            (4, 0, "daily_range", "empty", *[None] * 6),
            (5, 1, "hourly", "ok", "2025102400", 1, 1, None, 1, None),
            (6, 0, "weekly", "bad_request", *[None] * 6),
            (7, 0, "daily", "empty", *[None] * 6),
        ],
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Run the selected queries concurrently, since scheduling overhead dominates small queries."""

    def run_query(name, data_dir):
        result_df = all_queries()[name](
            spark, write_data_set(data_dir, EXAMPLES[name][0])
        )
        return result_df.schema, result_df.collect()

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    query_names = [item.callspec.params["name"] for item in selected_tests]
    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(run_query, name, tmp_path_factory.mktemp(name))
            for name in query_names
        }


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_returns_expected_schema_and_rows(name, results):
    _, expected_ddl, expected_rows = EXAMPLES[name]
    schema, rows = results[name].result()
    assert schema.simpleString() == StructType.fromDDL(expected_ddl).simpleString()
    assert_same_rows(rows, expected_rows)
