"""Parse raw text into typed events, recording a reason for each rejected record."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktide.functions import event_json
from clicktide.functions.text import is_blank, trim_start
from clicktide.functions.times import is_supported_timestamp, utc_day_key


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse the ``line`` column, adding ``status``, ``reason`` and the eight event columns.

    The status is ``ok``, ``blank`` or ``error``. Only ``ok`` lines have event values and only
    errors have a reason. Malformed lines never fail the job.
    """
    text = F.col("_text")
    parse_error = F.col("_fault")
    is_object = event_json.is_valid_object(F.col("_strings"))
    is_ambiguous = event_json.count_non_null_values(text) > F.expr(
        event_json.count_unambiguous_values_sql("_strings")
    )
    has_invalid_field = F.col("_event").isNull()
    parsed = (
        lines.withColumn("_text", trim_start(F.col("line")))
        .withColumn("_strings", event_json.parse_object(text))
        .withColumn(
            "_entries", F.when(is_object & is_ambiguous, event_json.parse_entries(text))
        )
        .withColumn(
            "_checked", F.expr(event_json.validate_entries_sql("get(_entries, 0)"))
        )
        .withColumn(
            "_event", F.expr(event_json.typed_event_sql("_strings", "_checked"))
        )
        .withColumn(
            "_fault",
            F.when(~is_object, "not_json_object").when(
                has_invalid_field, "bad_field_value"
            ),
        )
    )
    parse_result = F.struct(
        F.when(text == "", "blank")
        .when(parse_error.isNull(), "ok")
        .otherwise("error")
        .alias("status"),
        F.when(text != "", parse_error).alias("reason"),
        F.when(parse_error.isNull(), F.col("_event")).alias("event"),
    )
    input_cols = lines.columns
    return (
        parsed.select(*input_cols, _evaluate_once(parse_result))
        .selectExpr("*", "event.*")
        .drop("event")
    )


def parse_bodies(requests: DataFrame) -> DataFrame:
    """Parse the ``body`` column, adding ``is_array`` and ``events``.

    The body may be a single event or an array of events. ``events`` is an array in both cases, and
    is null if the body is neither or if any element cannot be parsed as an event.
    """
    text = F.col("_text")
    unambiguous_count = F.expr(
        f"aggregate(_strings, 0, (n, e) -> n + {event_json.count_unambiguous_values_sql('e')})"
    )
    is_ambiguous = event_json.count_non_null_values(text) > unambiguous_count
    event_sql = (
        f"if(e IS NULL, NULL, {event_json.typed_event_sql('e', 'get(_checked, i)')})"
    )
    all_parsed = F.forall("_events", lambda event: event.isNotNull())
    parsed = (
        requests.withColumn("_text", trim_start(F.col("body")))
        .withColumn("_strings", event_json.parse_objects(text))
        .withColumn("_entries", F.when(is_ambiguous, event_json.parse_entries(text)))
        .selectExpr(
            "*",
            f"transform(_entries, m -> {event_json.validate_entries_sql('m')}) AS _checked",
        )
        .selectExpr("*", f"transform(_strings, (e, i) -> {event_sql}) AS _events")
    )
    parse_result = F.struct(
        text.startswith("[").alias("is_array"),
        F.when(all_parsed, F.col("_events")).alias("events"),
    )
    return parsed.select(*requests.columns, _evaluate_once(parse_result))


def classify_lines(lines: DataFrame) -> DataFrame:
    """Parse lines and add ``kind``; lines without a valid timestamp or user also get a ``reason``.

    The kind is the first match among ``blank``, ``error``, ``no_time``, ``no_user`` and
    ``usable``.
    """
    kind = (
        F.when(F.col("status") != "ok", F.col("status"))
        .when(
            F.col("ts_ms").isNull() | ~is_supported_timestamp(F.col("ts_ms")), "no_time"
        )
        .when(F.col("user_id").isNull(), "no_user")
        .otherwise("usable")
    )
    missing_field_reason = F.when(
        F.col("kind").isin("no_time", "no_user"), F.col("kind")
    )
    classified = parse_lines(lines).withColumn("kind", kind)
    return classified.withColumn("reason", F.coalesce("reason", missing_field_reason))


def add_audit_flags(classified: DataFrame) -> DataFrame:
    """Select the audit columns and add data quality flags. Only rejected lines keep their text."""
    is_usable = F.col("kind") == "usable"
    return classified.select(
        "log_dir",
        "file_name",
        "kind",
        "reason",
        F.when(F.col("reason").isNotNull(), F.col("line")).alias("line"),
        (is_usable & is_blank(F.col("user_id"))).alias("blank_user"),
        (is_usable & F.col("page_url").isNull()).alias("no_page"),
        (utc_day_key(F.col("ts_ms"), "/") != F.col("log_dir")).alias("misfiled"),
    )


def summarize_folder_audit(flagged_lines: DataFrame) -> DataFrame:
    """Count the lines in each log directory by kind and by audit flag."""
    kind_by_column = {
        "blank_lines": "blank",
        "parse_errors": "error",
        "no_time": "no_time",
        "no_user": "no_user",
        "usable": "usable",
    }
    return flagged_lines.groupBy("log_dir").agg(
        F.count_distinct("file_name").alias("file_count"),
        F.count("*").alias("line_count"),
        *[
            F.count_if(F.col("kind") == kind).alias(name)
            for name, kind in kind_by_column.items()
        ],
        *[
            F.count_if(flag).alias(flag)
            for flag in ("blank_user", "no_page", "misfiled")
        ],
    )


def _evaluate_once(fields: Column) -> Column:
    # Predicate pushdown through a projection would re-parse the JSON for every column the filter
    # references. A generator prevents this, as filters on its output cannot be pushed below it.
    return F.inline(F.array(fields))
