"""JSON serialization, parsing and validation of events.

An event is one strict JSON object at the start of a string. Unknown keys are ignored, and duplicate
keys resolve to the last value. Text fields accept strings, numbers and booleans. Numeric fields
accept numbers, truncated toward zero, or integer strings; a blank string becomes null. Any other
non-null value invalidates the event, even if a later duplicate key overrides it.

Every input is parsed once with all fields as strings, which is enough for nearly all events. That
pass cannot distinguish ``12.5`` from ``"12.5"`` or an object from a string that looks like one, and
it keeps only the last of any duplicate keys. The few ambiguous events are parsed again into map
entries, after tagging their strings as ``":text"`` and their numbers as ``"digits:"``.

The validation helpers for the eight fields take and return SQL expressions, so they work on both a
log line's columns and the elements of a posted array. Their ``parsed`` and ``entries`` arguments
refer to the results of the first and second pass.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON keys mapped to column names, in serialization order.
TEXT_FIELDS = {
    "userId": "user_id",
    "eventType": "event_type",
    "pageUrl": "page_url",
    "referrer": "referrer",
    "ipAddress": "ip_address",
    "userAgent": "user_agent",
}
NUMBER_FIELDS = {"timestamp": "ts_ms", "duration": "duration_ms"}
FIELDS = TEXT_FIELDS | NUMBER_FIELDS

EVENT_COLUMNS = tuple(FIELDS.values())
EVENT_SCHEMA = ", ".join(
    f"{column} {'string' if key in TEXT_FIELDS else 'bigint'}"
    for key, column in FIELDS.items()
)

_STRING_FIELDS = ", ".join(f"`{key}`: string" for key in FIELDS)
_INTEGER_PATTERN = r"\A[\x00-\x20]*+[+-]?[0-9]++[\x00-\x20]*+\z"
_PREFIXED_BLANK_PATTERN = r"\A:[\x00-\x20]*+\z"
_STRING_OR_NUMBER_PATTERN = r'"((?:[^"\\]++|\\.)*+)"|(-?[0-9][0-9.eE+-]*+)'
_KEY_WITH_VALUE_PATTERN = r'"\s*+:\s*+(?!null)'
_CORRUPT_RECORD_COLUMN = "_broken"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}


def serialize_event() -> Column:
    """Serialize the event columns to compact JSON, keeping all eight keys even if null."""
    event = F.struct(*[F.col(column).alias(key) for key, column in FIELDS.items()])
    return F.to_json(event, {"ignoreNullFields": "false"})


def parse_object(text: Column) -> Column:
    """Parse the JSON object at the start of ``text`` into a struct of string fields."""
    schema = f"struct<{_STRING_FIELDS}, {_CORRUPT_RECORD_COLUMN}: string>"
    return F.when(text.startswith("{"), F.from_json(text, schema, _STRICT_JSON_OPTIONS))


def extract_user_id(text: Column) -> Column:
    """Extract the user ID from event JSON without validating the other fields."""
    return F.from_json(text, "struct<userId: string>", _STRICT_JSON_OPTIONS)["userId"]


def is_valid_object(parsed: Column) -> Column:
    """Check whether :func:`parse_object` parsed its input as strict JSON."""
    return parsed.isNotNull() & parsed[_CORRUPT_RECORD_COLUMN].isNull()


def parse_objects(text: Column) -> Column:
    """Parse a JSON array of objects, or a single object, into an array of structs; else null."""
    # Inside an array, Spark silently turns a malformed string into a null field and continues.
    # Parsing with an empty schema leaves no partial result to recover, so malformed input fails.
    is_valid_json = F.from_json(
        text, "array<struct<>>", _STRICT_JSON_OPTIONS
    ).isNotNull()
    return F.when(
        is_valid_json,
        F.from_json(text, f"array<struct<{_STRING_FIELDS}>>", _STRICT_JSON_OPTIONS),
    )


def parse_entries(text: Column) -> Column:
    """Parse strict JSON into one map of tagged keys and values per object, keeping duplicates."""
    tagged_json = F.regexp_replace(text, _STRING_OR_NUMBER_PATTERN, '"$2:$1"')
    map_schema = "map<string, string>"
    parsed_array = F.when(
        text.startswith("["), F.from_json(tagged_json, f"array<{map_schema}>")
    )
    return parsed_array.otherwise(F.array(F.from_json(tagged_json, map_schema)))


def count_non_null_values(text: Column) -> Column:
    """Return an upper bound on the number of JSON keys with a non-null value."""
    return F.regexp_count(text, F.lit(_KEY_WITH_VALUE_PATTERN))


def count_unambiguous_values_sql(parsed: str) -> str:
    """Build SQL that counts the fields whose value is valid regardless of its JSON type.

    An event is ambiguous if :func:`count_non_null_values` exceeds this count.
    """
    conditions = [f"left({parsed}.{key}, 1) NOT IN ('{{', '[')" for key in TEXT_FIELDS]
    conditions += [
        f"{_parse_integer_sql(f'{parsed}.{key}')} IS NOT NULL" for key in NUMBER_FIELDS
    ]
    return " + ".join(f"if({condition}, 1, 0)" for condition in conditions)


def validate_entries_sql(entries: str) -> str:
    """Build SQL giving the key, numeric value and validity of each :func:`parse_entries` entry."""
    text_keys, number_keys = (
        ", ".join(f"':{key}'" for key in fields)
        for fields in (TEXT_FIELDS, NUMBER_FIELDS)
    )
    number_sql = f"""CASE
        WHEN entry.key NOT IN ({number_keys}) THEN NULL
        WHEN startswith(entry.value, ':') THEN {_parse_integer_sql("substr(entry.value, 2)")}
        WHEN endswith(entry.value, ':') THEN {_truncate_number_sql("entry.value")}
    END"""
    is_valid_sql = f"""CASE
        WHEN entry.value IS NULL THEN true
        WHEN entry.key IN ({text_keys}) THEN left(entry.value, 1) NOT IN ('{{', '[')
        WHEN entry.key IN ({number_keys})
            THEN entry.number IS NOT NULL OR entry.value RLIKE r'{_PREFIXED_BLANK_PATTERN}'
        ELSE true
    END"""
    parsed_entry_sql = (
        f"struct(entry.key AS key, entry.value AS value, {number_sql} AS number)"
    )
    return f"""transform(
        transform(map_entries({entries}), entry -> {parsed_entry_sql}),
        entry -> struct(entry.key AS key, entry.number AS number, {is_valid_sql} AS fits))"""


def typed_event_sql(parsed: str, validated: str) -> str:
    """Build SQL for a struct of the eight typed event columns, or null if any value is invalid.

    ``validated`` is the :func:`validate_entries_sql` result for an ambiguous event, otherwise null.
    """
    columns = [f"{parsed}.{key} AS {column}" for key, column in TEXT_FIELDS.items()]
    for key, column in NUMBER_FIELDS.items():
        last_index = f"size({validated}) - int(array_position(reverse({validated}.key), ':{key}'))"
        columns.append(
            f"if({validated} IS NULL, try_cast({parsed}.{key} AS bigint),"
            f" get({validated}.number, {last_index})) AS {column}"
        )
    return f"if(array_contains({validated}.fits, false), NULL, struct({', '.join(columns)}))"


def _parse_integer_sql(text: str) -> str:
    return f"if({text} RLIKE r'{_INTEGER_PATTERN}', try_cast({text} AS bigint), NULL)"


def _truncate_number_sql(number: str) -> str:
    """Truncate a JSON number toward zero, shifting its decimal point to avoid double rounding."""
    fraction = f"regexp_extract({number}, '[.]([0-9]+)')"
    digits = (
        f"trim(LEADING '0' FROM regexp_extract({number}, '([0-9]+)') || {fraction})"
    )
    exponent = (
        f"coalesce(try_cast(regexp_extract({number}, '[eE]([-+0-9]+)') AS double), 0)"
    )
    integer_length = f"(length({digits}) - length({fraction}) + {exponent})"
    sign = f"if(startswith({number}, '-'), '-', '')"
    return f"""CASE
        WHEN {digits} = '' OR {integer_length} <= 0 THEN 0L
        WHEN {integer_length} <= 19 THEN try_cast({sign} || rpad({digits}, int({integer_length}), '0') AS bigint)
    END"""
