"""Year-over-year retail marts from till lines."""

from __future__ import annotations

import inspect
import logging
import tomllib
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmarts.incremental.latest_lines import LatestLines
from tillmarts.incremental.weekly_close import WeeklyClose
from tillmarts.incremental.weekly_fact import WeeklyFact
from tillmarts.jobs import JOBS
from tillmarts.plans.publish import describe_tables, refresh
from tillmarts.session import build_session
from tillmarts.settings import LiquorRule, Settings, default_run_date
from tillmarts.sources.reader import SchemaError, Source, read_lines
from tillmarts.sources.tables import CatalogDestination, open_folder
from tillmarts.streaming.feed import Pace


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        args.command(args)
    except SchemaError as error:
        raise SystemExit(f"The sources don't match their schemas: {error}") from None


def _refresh(args: Namespace) -> None:
    """Replace the five reporting tables."""
    source = _source(args)
    settings = _build_settings(args)
    spark = build_session()
    if args.database:
        destination = CatalogDestination(spark, args.database, args.prefix, args.format)
    else:
        destination = open_folder(spark, args.destination)
    refresh(
        spark,
        source,
        destination,
        settings,
        resume=args.resume,
        with_sales=args.with_sales,
    )
    describe_tables(destination).show()


def _run(args: Namespace) -> None:
    """Run one job, and show or store its result."""
    job = JOBS[args.job]
    source = _source(args)
    options = _job_options(args)
    result = job(build_session(), source, **options)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


def _list_jobs(args: Namespace) -> None:
    """List the jobs."""
    for name, job in JOBS.items():
        print(f"{name:30}{inspect.getdoc(job).splitlines()[0]}")


def _merge_fact(args: Namespace) -> None:
    """Merge the till lines loaded since the last merge into the stored weekly fact."""
    source = _source(args)
    settings = _build_settings(args)
    WeeklyFact(build_session(), source, args.destination).merge(
        settings, args.loaded_before
    )


def _roll_fact(args: Namespace) -> None:
    """Roll the stored weekly fact to the run date."""
    source = _source(args)
    settings = _build_settings(args)
    changes = WeeklyFact(build_session(), source, args.destination).roll(settings)
    changes.filter("inserted + deleted + updated > 0").orderBy("week_end_date").show()


def _close_week(args: Namespace) -> None:
    """Update the weekly fact and the five reporting tables to the run date, and show restated sales."""
    source = _source(args)
    settings = _build_settings(args)
    weekly_close = WeeklyClose(build_session(), source, args.destination)
    weekly_close.close(settings)
    restated = weekly_close.restatements().filter(
        (F.col("run_date") == settings.run_date) & (F.col("restated_cy") != 0)
    )
    restated.orderBy(F.abs("restated_cy").desc()).show()


def _upsert_lines(args: Namespace) -> None:
    """Upsert a batch of till lines, keeping the latest version of each line."""
    source, spark = _source(args), build_session()
    LatestLines(spark, args.destination, args.period).upsert(
        _batch(spark, source, args)
    )


def _build_parser() -> ArgumentParser:
    input_parser = ArgumentParser(add_help=False)
    input_parser.add_argument(
        "--source",
        metavar="FOLDER",
        help="folder with <table>.parquet for each source table",
    )
    input_parser.add_argument(
        "--config",
        metavar="FILE",
        type=_read_config,
        default={},
        help="TOML: [tables] and [rules]",
    )
    input_parser.add_argument(
        "--run-date",
        metavar="YYYY-MM-DD",
        type=date.fromisoformat,
        help="default: today",
    )
    destination_parser = ArgumentParser(add_help=False)
    destination_parser.add_argument(
        "--destination",
        metavar="FOLDER",
        required=True,
        help="folder of the stored table",
    )
    batch_parser = ArgumentParser(add_help=False)
    batch_parser.add_argument(
        "--loaded-before",
        metavar="TIME",
        type=_parse_timestamp,
        help="first load time after the batch, in UTC",
    )

    parser = ArgumentParser(prog="tillmarts", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, command: Callable[[Namespace], None], *parents: ArgumentParser
    ) -> ArgumentParser:
        command_parser = subparsers.add_parser(
            name, parents=parents, help=command.__doc__, description=command.__doc__
        )
        command_parser.set_defaults(command=command)
        return command_parser

    subparser = add_command("refresh", _refresh, input_parser)
    target_group = subparser.add_mutually_exclusive_group(required=True)
    target_group.add_argument(
        "--destination", metavar="FOLDER", help="write Parquet tables under this folder"
    )
    target_group.add_argument(
        "--database", help="write managed tables to this catalog database"
    )
    subparser.add_argument(
        "--prefix", default="", help="start of the table names in the database"
    )
    subparser.add_argument(
        "--format",
        default="parquet",
        help="table format in the database, such as delta",
    )
    subparser.add_argument(
        "--resume",
        action="store_true",
        help="skip the tables that a stopped refresh finished",
    )
    subparser.add_argument(
        "--with-sales",
        action="store_true",
        help="also publish the sales table and its lookups",
    )

    subparser = add_command("run", _run, input_parser)
    subparser.add_argument(
        "job", choices=JOBS, metavar="JOB", help="a name from 'tillmarts jobs'"
    )
    subparser.add_argument(
        "--output", metavar="FOLDER", help="write the result to this new Parquet folder"
    )
    subparser.add_argument(
        "--destination",
        metavar="FOLDER",
        help="where a job that keeps tables keeps them",
    )
    subparser.add_argument(
        "--set",
        metavar="NAME=N",
        action="append",
        default=[],
        help="a whole-number parameter, such as count=20",
    )
    subparser.add_argument(
        "--files-per-batch",
        metavar="N",
        type=int,
        help="most files in one batch of a stream",
    )
    subparser.add_argument(
        "--every", metavar="INTERVAL", help="keep a stream running, e.g. '5 minutes'"
    )

    add_command("jobs", _list_jobs)
    add_command(
        "merge-fact", _merge_fact, input_parser, destination_parser, batch_parser
    )
    add_command("roll-fact", _roll_fact, input_parser, destination_parser)
    add_command("close-week", _close_week, input_parser, destination_parser)
    subparser = add_command(
        "upsert-lines", _upsert_lines, input_parser, destination_parser, batch_parser
    )
    subparser.add_argument(
        "--loaded-from",
        metavar="TIME",
        type=_parse_timestamp,
        help="first load time of the batch, in UTC",
    )
    subparser.add_argument(
        "--period",
        choices=["day", "week", "month"],
        default="day",
        help="span of a partition",
    )
    return parser


def _read_config(path: str) -> dict:
    return tomllib.loads(Path(path).read_text(encoding="utf-8"))


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _source(args: Namespace) -> Source:
    if source := args.source or args.config.get("tables"):
        return source
    raise SystemExit("Give --source, or a --config with a [tables] section")


def _build_settings(args: Namespace) -> Settings:
    raw_rules = args.config.get("rules", {})
    rules = {
        name: tuple(value) if isinstance(value, list) else value
        for name, value in raw_rules.items()
    }
    try:
        return Settings(
            args.run_date or default_run_date(),
            liquor=LiquorRule(**rules.pop("liquor", {})),
            **rules,
        )
    except (TypeError, ValueError) as error:
        raise SystemExit(f"The [rules] are not valid: {error}") from None


def _job_options(args: Namespace) -> dict[str, object]:
    """Build the keyword arguments for the selected job."""
    parameters = inspect.signature(JOBS[args.job]).parameters
    if args.destination and "destination" not in parameters:
        raise SystemExit(
            f"{args.job} keeps no tables of its own; store its result with --output"
        )
    trigger_config = Pace(args.files_per_batch, args.every)
    available_options = {
        "settings": _build_settings(args),
        "destination": args.destination,
        "pace": trigger_config,
    }
    options = {
        name: value for name, value in available_options.items() if name in parameters
    }

    int_params = [
        name
        for name, parameter in parameters.items()
        if isinstance(parameter.default, int)
    ]
    for assignment in args.set:
        name, _, value = assignment.partition("=")
        if name not in int_params or not value.isdecimal():
            raise SystemExit(
                f"Can't set {assignment}; {args.job} takes numbers for: {', '.join(int_params) or 'nothing'}"
            )
        options[name] = int(value)
    return options


def _batch(spark: SparkSession, source: Source, args: Namespace) -> DataFrame:
    lines = read_lines(spark, source)
    if args.loaded_from:
        lines = lines.filter(F.col("loaded_at") >= args.loaded_from)
    if args.loaded_before:
        lines = lines.filter(F.col("loaded_at") < args.loaded_before)
    return lines
