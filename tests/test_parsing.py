"""Test event parsing and serialization. The malformed lines here are synthetic."""

from __future__ import annotations

import json
import random
import re
from decimal import Decimal

import pytest

from clicktide.functions.event_json import (
    EVENT_COLUMNS,
    NUMBER_FIELDS,
    TEXT_FIELDS,
    serialize_event,
)
from clicktide.operators.parsing import parse_bodies, parse_lines
from tests.odd_data import generate_edge_case_events
from tests.support import assert_same_rows, event, make_df

# Maps each input line to its expected non-null column values.
PARSABLE_CASES = {
    "{}": {},
    '{"userId":"a","timestamp":1717000000000,"x":1}': {
        "user_id": "a",
        "ts_ms": 1717000000000,
    },
    '{"userId":12,"eventType":true}': {"user_id": "12", "event_type": "true"},
    '{"userId":"","pageUrl":null}': {"user_id": ""},
    '{"userId":"{\\"a\\":1}","referrer":"[1]"}': {
        "user_id": '{"a":1}',
        "referrer": "[1]",
    },
    '{"userId":"a","userId":"b"}': {"user_id": "b"},
    '{"userId":"a","userId":null}': {},
    '{"userid":"a","x":{"userId":"inner"}}': {},
    '{"userId":"\\u00e9\\ud83d\\ude00\\n"}': {"user_id": "é😀\n"},
    '{"userId":"a"} trailing': {"user_id": "a"},
    '{"userId":"a"}{"userId":"b"}': {"user_id": "a"},
    '\x00\t {"userId":"a"}\r': {"user_id": "a"},
    '{"_broken":"only a key"}': {},
    '{"timestamp":" -12 ","duration":"+007"}': {"ts_ms": -12, "duration_ms": 7},
    '{"timestamp":"","duration":" \\t"}': {},
    '{"timestamp":1717000000000.99999999}': {"ts_ms": 1717000000000},
    '{"timestamp":1.7E12,"duration":-1.9}': {"ts_ms": 1700000000000, "duration_ms": -1},
    '{"timestamp":1e3,"duration":5e-1}': {"ts_ms": 1000, "duration_ms": 0},
    '{"timestamp":9223372036854775807}': {"ts_ms": 2**63 - 1},
    '{"timestamp":"-9223372036854775808"}': {"ts_ms": -(2**63)},
    '{"timestamp":1.7170000000009999999e12}': {"ts_ms": 1717000000000},
    '{"timestamp":-9.2233720368547758089e18}': {"ts_ms": -(2**63)},
    '{"duration":0e999}': {"duration_ms": 0},
    '{"timestamp":0.0012e+4,"duration":7e-99999999999}': {
        "ts_ms": 12,
        "duration_ms": 0,
    },
    '{"timestamp":1.5,"timestamp":"2","x":{"a":[],"a":{"duration":true}}}': {
        "ts_ms": 2
    },
}
NOT_JSON_OBJECTS = [
    *[
        "null",
        "not json",
        "7",
        '[{"userId":"z"}]',
        '{"userId":"a"',
        "{'userId':'q'}",
        "{userId:1}",
    ],
    *[
        '{"userId":"a",}',
        '{"x":[1,]}',
        '{"x":NaN}',
        '{"x":01}',
        '{"userId":"a\tb"}',
        " {}",
    ],
]
INVALID_VALUE_LINES = [
    *[
        '{"userId":{"q":1}}',
        '{"userAgent":[]}',
        '{"timestamp":true}',
        '{"timestamp":[1]}',
    ],
    *[
        '{"duration":"abc"}',
        '{"timestamp":"12.5"}',
        '{"timestamp":"1e3"}',
        '{"timestamp":"1 2"}',
    ],
    *['{"timestamp":9223372036854775808}', '{"timestamp":1e19}', '{"duration":1e400}'],
    *['{"timestamp":"-"}', '{"timestamp":"12\\u007f"}', '{"timestamp":"١٢"}'],
    *['{"timestamp":9.223372036854775808e18}', '{"duration":"x","duration":1}'],
    *['{"userId":[],"userId":"a"}', '{"\\u0074imestamp" : true,"timestamp":null}'],
]
WHITE_SPACE = "".join(map(chr, range(0x21)))
BLANK_LINES = ["", "  \t ", "\r", "\x00"]


@pytest.fixture(scope="module")
def parsed(spark):
    lines = [
        (line,)
        for line in [
            *PARSABLE_CASES,
            *NOT_JSON_OBJECTS,
            *INVALID_VALUE_LINES,
            *BLANK_LINES,
        ]
    ]
    return {
        row["line"]: row
        for row in parse_lines(make_df(spark, lines, "line string")).collect()
    }


def outcome(row):
    return row["status"], row["reason"], get_non_null_fields(row)


def get_non_null_fields(row):
    return {column: row[column] for column in EVENT_COLUMNS if row[column] is not None}


@pytest.mark.parametrize("line", PARSABLE_CASES)
def test_parses_valid_line(parsed, line):
    assert outcome(parsed[line]) == ("ok", None, PARSABLE_CASES[line])


@pytest.mark.parametrize("line", NOT_JSON_OBJECTS)
def test_rejects_line_that_is_not_a_strict_json_object(parsed, line):
    assert outcome(parsed[line]) == ("error", "not_json_object", {})


@pytest.mark.parametrize("line", INVALID_VALUE_LINES)
def test_rejects_line_with_invalid_field_value(parsed, line):
    assert outcome(parsed[line]) == ("error", "bad_field_value", {})


@pytest.mark.parametrize("line", BLANK_LINES)
def test_blank_line_is_not_an_error(parsed, line):
    assert outcome(parsed[line]) == ("blank", None, {})


def test_array_elements_are_parsed_like_lines(spark):
    elements = [
        line
        for line in PARSABLE_CASES
        if line[0] + line[-1] == "{}" and "}{" not in line
    ]
    bodies = [(line, f"[{{}}, {line}]") for line in elements + INVALID_VALUE_LINES]
    rows = parse_bodies(make_df(spark, bodies, "line string, body string")).collect()
    second_events = {
        row["line"]: row["events"] and get_non_null_fields(row["events"][1])
        for row in rows
    }
    assert second_events == {line: PARSABLE_CASES.get(line) for line, _ in bodies}


def test_event_serialization_round_trips(spark):
    events = make_df(spark, generate_edge_case_events(random.Random(2), 300))
    lines_df = events.select(serialize_event().alias("line"))
    assert_same_rows(parse_lines(lines_df).select(*EVENT_COLUMNS), events)


def test_serialized_event_is_compact_and_minimally_escaped(spark):
    serialized = (
        make_df(spark, [event('é"\\', 5, "/a\t\x1f")])
        .select(serialize_event())
        .first()[0]
    )
    assert serialized == (
        '{"userId":"é\\"\\\\","eventType":null,"pageUrl":"/a\\t\\u001F","referrer":null,'
        '"ipAddress":null,"userAgent":null,"timestamp":5,"duration":null}'
    )


def damaged(originals, count):
    """Return `count` distinct fuzzed strings, each an original with one or two random mutations."""
    rng, texts = random.Random(3), set()
    while len(texts) < count:
        text = rng.choice(originals)
        for _ in range(rng.randint(1, 2)):
            start = rng.randrange(len(text) + 1)
            replacement = rng.choice(
                [*'{}[]":,\\/.-+eE09 \t\x00\x0cx', "", "null", "true", '"a":']
            )
            text = text[:start] + replacement + text[start + rng.randint(0, 2) :]
        texts.add(text)
    return sorted(texts)


def parse_reference_numbers(text):
    """Parse each event's timestamp and duration with Python's JSON decoder; return None if unparsable."""

    def parse_number(value):
        if isinstance(value, str) and re.fullmatch(
            r"([+-]?[0-9]+)?", value.strip(WHITE_SPACE)
        ):
            value = int(value.strip(WHITE_SPACE)) if value.strip(WHITE_SPACE) else None
        if value is None:
            return None
        if type(value) not in (int, Decimal) or not -(2**63) - 1 < value < 2**63:
            raise ValueError(value)
        return int(value)

    def parse_number_fields(pairs):
        if not isinstance(pairs, tuple):
            raise ValueError(pairs)
        if any(
            key in TEXT_FIELDS and isinstance(value, tuple | list)
            for key, value in pairs
        ):
            raise ValueError(pairs)
        numbers = {
            key: parse_number(value) for key, value in pairs if key in NUMBER_FIELDS
        }
        return [numbers.get(key) for key in NUMBER_FIELDS]

    try:
        decoder = json.JSONDecoder(
            parse_float=Decimal, parse_constant=int, object_pairs_hook=tuple
        )
        value, _ = decoder.raw_decode(text.strip(WHITE_SPACE))
        return [
            parse_number_fields(fields)
            for fields in (value if isinstance(value, list) else [value])
        ]
    except (ValueError, ArithmeticError):
        return None


def test_fuzzed_lines_match_strict_json_decoder(spark):
    lines = damaged([*PARSABLE_CASES, *NOT_JSON_OBJECTS, *INVALID_VALUE_LINES], 20_000)
    parsed_df = parse_lines(make_df(spark, zip(lines), "line string"))
    assert_same_rows(
        parsed_df.selectExpr(
            "line", "if(status = 'ok', array(array(ts_ms, duration_ms)), NULL)"
        ),
        [
            (
                line,
                (
                    parse_reference_numbers(line)
                    if line.strip(WHITE_SPACE).startswith("{")
                    else None
                ),
            )
            for line in lines
        ],
    )


def test_fuzzed_arrays_match_strict_json_decoder(spark):
    elements = [*PARSABLE_CASES, *INVALID_VALUE_LINES]
    bodies = damaged([f'[{element},{{"userId":"z"}}]' for element in elements], 20_000)
    parsed_df = parse_bodies(make_df(spark, zip(bodies), "body string"))
    assert_same_rows(
        parsed_df.selectExpr(
            "body", "transform(events, e -> array(e.ts_ms, e.duration_ms))"
        ),
        [(body, parse_reference_numbers(body)) for body in bodies],
    )
