"""Maintain a table with one distinct-visitor sketch per day."""

from __future__ import annotations

from pyspark.sql import DataFrame

from clicktide.operators.sketches import daily_visitor_sketches
from clicktide.operators.tallies import enrich_events
from clicktide.settings import DEFAULTS, Settings
from clicktide.sources.day_tables import DayTable, TableLayout
from clicktide.sources.filesystem import Folder

VISITOR_SKETCHES = TableLayout(
    "visitor_sketches",
    "day string, day_no bigint, pv bigint, visitors binary",
    grows=False,
)


def store_visitor_sketches(
    events: DataFrame, output: Folder, settings: Settings = DEFAULTS
) -> DayTable:
    """Overwrite the sketch for each day in ``events``, which must contain complete days."""
    table = DayTable(output / "tables", VISITOR_SKETCHES)
    table.replace_days(daily_visitor_sketches(enrich_events(events, settings)))
    return table
