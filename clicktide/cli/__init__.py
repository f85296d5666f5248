"""Command-line interface. Results are written to stdout as one JSON object per line.

The exit code is 0 on success, 1 if input is missing or a job fails, and 2 for invalid arguments.
"""

from __future__ import annotations

import logging
import sys
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from clicktide.cli.arguments import build_parser
from clicktide.cli.commands import print_reports
from clicktide.plans.batch_run import RunFailedError
from clicktide.session import build_session
from clicktide.sources.log_folders import MissingInputError


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return the exit code."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("clicktide").setLevel(logging.INFO)
    try:
        options.command(spark or build_session(), options)
    except (RunFailedError, MissingInputError, AnalysisException, ValueError) as error:
        if isinstance(error, RunFailedError):
            print_reports(error.reports)
        print(f"clicktide: {error}", file=sys.stderr)
        return 1
    return 0
