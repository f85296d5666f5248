"""The commands and their options."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Callable
from datetime import date

from clicktide.cli import commands
from clicktide.operators.answers import DEFAULT_LIMIT
from clicktide.plans.analyses import ANALYSES, CORE_ANALYSES
from clicktide.plans.backfill import DAYS_PER_BATCH
from clicktide.plans.questions import ROUTES
from clicktide.queries import all_queries
from clicktide.settings import DEFAULTS
from clicktide.sources.sample_events import SAMPLE_PAGES

_POSTS_HELP = "Parquet with request_id, endpoint and body"
_LOGS_HELP = "the folder of the raw log, with files below yyyy/MM/dd"
_OUTPUT_HELP = "the folder of the result tables, backups and rejects"
_DATE_ARG_KWARGS = {"type": date.fromisoformat, "metavar": "yyyy-MM-dd"}


def build_parser() -> ArgumentParser:
    """A parser whose result holds the function to call as ``command``."""
    parser = ArgumentParser("clicktide", description="Clickstream analytics on Spark.")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(function: Callable[..., None], **paths: str) -> ArgumentParser:
        name = function.__name__.replace("_", "-")
        summary = function.__doc__
        command = subparsers.add_parser(
            name, help=summary, description=summary, allow_abbrev=False
        )
        command.set_defaults(command=function)
        for option, meaning in paths.items():
            command.add_argument(
                f"--{option}", required=True, metavar="PATH", help=meaning
            )
        return command

    collect = add(
        commands.collect, requests=_POSTS_HELP, logs=_LOGS_HELP, output=_OUTPUT_HELP
    )
    collect.add_argument(
        "--delivery", required=True, help="a name unique to these requests"
    )

    _add_sample_options(add(commands.sample, logs=_LOGS_HELP))
    _add_job_options(add(commands.run, input=_LOGS_HELP, output=_OUTPUT_HELP))

    run_day = add(commands.run_day, input=_LOGS_HELP, output=_OUTPUT_HELP)
    run_day.add_argument(
        "--date", help="default: today in the reporting zone", **_DATE_ARG_KWARGS
    )
    run_day.add_argument(
        "--extend-retention",
        action="store_true",
        help="also add the date to earlier base days",
    )
    _add_job_options(run_day)

    backfill = add(commands.backfill, input=_LOGS_HELP, output=_OUTPUT_HELP)
    backfill.add_argument("--first", required=True, **_DATE_ARG_KWARGS)
    backfill.add_argument("--last", required=True, **_DATE_ARG_KWARGS)
    backfill.add_argument(
        "--days-per-pass", type=int, default=DAYS_PER_BATCH, metavar="N"
    )
    _add_config_options(backfill)
    _add_config_options(
        add(
            commands.purge,
            users="Parquet with user_id",
            input=_LOGS_HELP,
            output=_OUTPUT_HELP,
        )
    )

    refresh = add(
        commands.refresh, events="Parquet with the event columns", output=_OUTPUT_HELP
    )
    refresh.add_argument(
        "--load", type=int, required=True, help="a number unique to these events"
    )
    _add_job_options(refresh)

    stream = add(
        commands.stream, input="the folder in which files appear", output=_OUTPUT_HELP
    )
    stream.add_argument("kind", choices=commands.STREAM_KINDS)
    stream.add_argument(
        "--every", help="such as '5 minutes'; default: stop once caught up"
    )
    stream.add_argument(
        "--logs", metavar="PATH", help="let the collector fill this raw log"
    )
    stream.add_argument(
        "--name", default="live", help="tells apart collectors that share a log"
    )
    _add_job_options(stream)

    init_tables = add(commands.init_tables, output=_OUTPUT_HELP)
    init_tables.add_argument(
        "--history", metavar="PATH", help="a data set with cells to load"
    )

    add(commands.audit, input=_LOGS_HELP, output=_OUTPUT_HELP)
    add(commands.compact, input=_LOGS_HELP, output=_OUTPUT_HELP)
    _add_lookup_subcommands(add(commands.lookup, output=_OUTPUT_HELP))

    answer = add(
        commands.answer,
        requests="Parquet shaped like stats_requests",
        output=_OUTPUT_HELP,
    )
    answer.add_argument(
        "route", nargs="?", choices=ROUTES, help="default: all, in one shape"
    )

    query = add(commands.query, data="the folder of a data set")
    query.add_argument(
        "name", choices=sorted(all_queries()), metavar="NAME", help="%(choices)s"
    )
    for command in (answer, query):
        command.add_argument(
            "--save", metavar="PATH", help="write to this new Parquet folder"
        )
    return parser


def _add_job_options(command: ArgumentParser) -> None:
    core = [analysis.name for analysis in CORE_ANALYSES]
    command.add_argument("--jobs", nargs="+", choices=ANALYSES, default=core)
    _add_config_options(command)


def _add_config_options(command: ArgumentParser) -> None:
    command.add_argument(
        "--zone", default=DEFAULTS.zone, help="the zone that defines days"
    )
    command.add_argument(
        "--funnel-steps", nargs="+", default=DEFAULTS.funnel_steps, metavar="TEXT"
    )
    command.add_argument(
        "--retention-days", type=int, default=DEFAULTS.retention_days, metavar="N"
    )
    command.add_argument(
        "--view-types", nargs="+", metavar="TYPE", help="default: all event types"
    )


def _add_sample_options(command: ArgumentParser) -> None:
    command.add_argument("--count", type=int, default=100, help="events in all")
    command.add_argument(
        "--days", type=int, default=1, help="how far back from now they reach"
    )
    command.add_argument("--users", type=int, default=10)
    command.add_argument("--pages", nargs="+", default=SAMPLE_PAGES, metavar="URL")
    command.add_argument("--seed", type=int, default=0)


def _add_lookup_subcommands(lookup: ArgumentParser) -> None:
    questions = lookup.add_subparsers(dest="question", required=True)
    questions.add_parser("overview")
    for name in ("daily", "top_pages", "page_detail", "hourly", "retention", "funnel"):
        questions.add_parser(name).add_argument("day", **_DATE_ARG_KWARGS)
    questions.choices["top_pages"].add_argument(
        "--limit", type=int, default=DEFAULT_LIMIT
    )
    questions.choices["page_detail"].add_argument("url")
    daily_range = questions.add_parser("daily_range")
    daily_range.add_argument("start", **_DATE_ARG_KWARGS)
    daily_range.add_argument("end", **_DATE_ARG_KWARGS)
