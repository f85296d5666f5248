"""Incrementally update the result tables as raw log files arrive."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktide.operators.parsing import parse_lines
from clicktide.operators.tallies import AGGREGATE_INPUT_COLUMNS
from clicktide.plans.analyses import CORE_ANALYSES, Analysis
from clicktide.plans.incremental import IncrementalTables
from clicktide.runtime import cached
from clicktide.settings import DEFAULTS, Settings
from clicktide.sources.filesystem import Folder
from clicktide.sources.rejects import keep_rejects


class StreamingLogTables:
    """Parses a stream of log lines into incremental ``tables`` and writes invalid lines to rejects."""

    def __init__(
        self,
        output: Folder,
        analyses: Sequence[Analysis] = CORE_ANALYSES,
        settings: Settings = DEFAULTS,
    ) -> None:
        self.tables = IncrementalTables(output, analyses, settings)
        self._output = output

    def apply(self, lines: DataFrame, load: int) -> None:
        """Process a micro-batch of (log_dir, file_name, line) rows."""
        source_cols = ("log_dir", "file_name", "line")
        reject_cols = [
            F.when(F.col("reason").isNotNull(), F.col(name)).alias(name)
            for name in source_cols
        ]
        with cached(
            parse_lines(lines).select(*reject_cols, "reason", *AGGREGATE_INPUT_COLUMNS)
        ) as parsed:
            self.tables.apply(parsed, load)
            keep_rejects(
                parsed.select(*source_cols, "reason"),
                self._output,
                f"live-lines-{load}",
            )
