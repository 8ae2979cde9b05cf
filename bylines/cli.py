"""Command-line interface with one subcommand per job.

The exit code is 0 on success, 1 if a source is rejected, and 2 for invalid arguments.
"""

import logging
import sys
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from bylines.catalog import QUERIES
from bylines.errors import OverlapError, SourceError
from bylines.operators.metrics import DEFAULT_LAST_TEXTS
from bylines.operators.profile import DOCUMENTED_OUTPUT, METRICS
from bylines.operators.scoring import trust_scores
from bylines.plans.backfill import backfill_months
from bylines.plans.profile_job import run_export_job, run_profile_job
from bylines.plans.refresh import ProfileRefresh
from bylines.plans.validation import check_sources, split_articles
from bylines.session import build_session
from bylines.sources.dump import read_export
from bylines.sources.guard import require_no_overlap
from bylines.sources.locations import Location
from bylines.sources.readers import read_articles
from bylines.sources.schema import (
    ARTICLE_SCHEMA,
    CHANGE_SCHEMA,
    DOCUMENTED_INPUT,
    REQUIRED_COLUMNS,
    ColumnMapping,
)
from bylines.sources.sinks import DOCUMENT_MODES, WRITE_MODES, DocumentCollection
from bylines.streaming import alerts, ingest, profiles, windows
from bylines.streaming.runner import read_parquet_stream
from bylines.workspace import cleaning_up

Command = Callable[[SparkSession, Namespace], None]

_ARTICLE_STREAM_JOBS = {
    "profiles": profiles.start_profiles,
    "departments": windows.start_department_days,
    "activity": windows.start_activity_periods,
    "bursts": windows.start_bursts,
}
_CHANGE_STREAM_JOBS = ("metrics", "alerts")

# Arguments that hold a subcommand's output and input paths.
_OUTPUT_PATH_ARGS = ("target", "accepted", "quarantine", "folder", "publish")
_INPUT_PATH_ARGS = ("source", "export", "changes", "inbox", "articles", "start_from")


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand, reusing the active SparkSession if there is one, and return the exit code."""
    args = _parse_args(argv)
    if args.command == "list":
        for name, query in sorted(QUERIES.items()):
            print(f"{name:36}{query.__doc__}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("bylines").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(
        args.master, dict(args.conf)
    )
    try:
        require_no_overlap(
            spark,
            *(
                [getattr(args, name, None) for name in names]
                for names in (_OUTPUT_PATH_ARGS, _INPUT_PATH_ARGS)
            ),
        )
        with cleaning_up():
            args.run(spark, args)
    except (SourceError, OverlapError) as error:
        print(f"bylines: {error}", file=sys.stderr)
        return 1 if isinstance(error, SourceError) else 2
    return 0


def _run_profile(spark: SparkSession, args: Namespace) -> None:
    """Write one profile per author."""
    target = Location(args.target or None, args.target_format, dict(args.target_option))
    if args.start_from:
        DocumentCollection(spark, args.target).start_from(
            spark.read.parquet(args.start_from)
        )
    run_profile_job(
        spark,
        _get_source_location(args),
        target,
        args.mode,
        metrics=args.metrics,
        last_n=args.last_texts,
        columns=_get_column_mapping(args),
        output_names=DOCUMENTED_OUTPUT if args.documented_output else None,
        changes=args.changes,
    )


def _run_export(spark: SparkSession, args: Namespace) -> None:
    """Build profiles from a JSON Lines export of a collection and write them as JSON Lines."""
    run_export_job(read_export(spark, args.export), args.target, args.quarantine)


def _check(spark: SparkSession, args: Namespace) -> None:
    """Validate collections as input for the profile job."""
    report = check_sources(
        spark, {path: Location(path, args.format) for path in args.sources}
    )
    results = report.collect()
    for row in (report.columns, *results):
        print(*row, sep="\t")
    if rejected_sources := sorted({row.source for row in results if not row.accepted}):
        raise SourceError(f"refused: {', '.join(rejected_sources)}")


def _run_split(spark: SparkSession, args: Namespace) -> None:
    """Split a collection into complete articles and quarantined records."""
    split_articles(_articles(spark, args), args.accepted, args.quarantine)


def _run_backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill or recompute partitions of the monthly author metrics table."""
    backfill_months(_articles(spark, args), args.target, args.first, args.last)


def _run_refresh(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update stored profiles from a change feed. Only the first run reads the collection."""
    refresh = ProfileRefresh(spark, args.folder)
    if not refresh.is_started:
        refresh.start(_articles(spark, args))
    applied_days = refresh.catch_up(
        spark.read.schema(CHANGE_SCHEMA).parquet(args.changes)
    )
    print("days applied:", ", ".join(map(str, applied_days)) or "none")
    if args.publish:
        Location(args.publish).write(refresh.profiles(), "overwrite")


def _run_stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job over the files that land in a directory."""
    _start_stream(spark, args).awaitTermination()


def _start_stream(spark: SparkSession, args: Namespace) -> StreamingQuery:
    if args.job == "ingest":
        lines = ingest.read_export_stream(spark, args.inbox, args.files_per_batch)
        return ingest.start_ingest(lines, args.folder, every=args.every)
    if args.job in _ARTICLE_STREAM_JOBS:
        article_stream = read_parquet_stream(
            spark, args.inbox, ARTICLE_SCHEMA, args.files_per_batch
        )
        return _ARTICLE_STREAM_JOBS[args.job](
            article_stream, args.folder, every=args.every
        )
    change_stream = read_parquet_stream(
        spark, args.inbox, CHANGE_SCHEMA, args.files_per_batch
    )
    articles = read_articles(spark, args.articles)
    if args.job == "metrics":
        return profiles.start_change_metrics(
            change_stream, articles, args.folder, every=args.every
        )
    return alerts.start_alerts(
        change_stream, trust_scores(articles), args.folder, every=args.every
    )


def _run_query(spark: SparkSession, args: Namespace) -> None:
    """Run a built-in query on a data directory; show the first rows or write the full result."""
    result = QUERIES[args.name](spark, args.data_dir)
    if args.target:
        Location(args.target, args.target_format).write(result, "error")
    else:
        result.show(truncate=40)


def _get_source_location(args: Namespace) -> Location:
    return Location(args.source or None, args.format, dict(args.option))


def _get_column_mapping(args: Namespace) -> ColumnMapping:
    base_mapping = DOCUMENTED_INPUT if args.documented_input else {}
    return {
        **base_mapping,
        **{name: source_name or None for name, source_name in args.column},
    }


def _articles(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_articles(spark, _get_source_location(args), _get_column_mapping(args))


def _parse_args(argv: Sequence[str] | None) -> Namespace:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if (
        args.command == "stream"
        and args.job in _CHANGE_STREAM_JOBS
        and not args.articles
    ):
        parser.error(f"the {args.job} stream needs --articles")
    if (
        args.command == "profile"
        and args.start_from
        and args.mode not in DOCUMENT_MODES
    ):
        parser.error(f"--start-from needs --mode {' or '.join(DOCUMENT_MODES)}")
    if unknown := [
        name for name, _ in getattr(args, "column", []) if name not in REQUIRED_COLUMNS
    ]:
        parser.error(
            f"--column: {', '.join(unknown)} is not among {', '.join(REQUIRED_COLUMNS)}"
        )
    return args


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="bylines",
        description="Writer profiles and trust scores for news articles.",
    )
    parser.add_argument("--master", help="Spark master, if not given to spark-submit")
    _add_key_value_arg(parser, "--conf", "a Spark setting")
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name: str, handler: Command) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    profile = _add_source_args(add_command("profile", _run_profile))
    profile.add_argument(
        "target", help='where the profiles go; "" for a connector without paths'
    )
    profile.add_argument("--mode", choices=WRITE_MODES, default="overwrite")
    profile.add_argument(
        "--start-from",
        metavar="TABLE",
        help="documents that a new upsert or replace target holds",
    )
    profile.add_argument(
        "--changes", metavar="TABLE", help="a change feed to apply to the source first"
    )
    profile.add_argument("--target-format", default="parquet")
    _add_key_value_arg(profile, "--target-option", "an option of the writer")
    profile.add_argument("--metrics", nargs="+", choices=METRICS, default=METRICS)
    profile.add_argument(
        "--last-texts", type=int, default=DEFAULT_LAST_TEXTS, metavar="N"
    )
    profile.add_argument(
        "--documented-output", action="store_true", help="use the long field names"
    )

    export = add_command("profile-export", _run_export)
    export.add_argument("export", help="file or folder of JSON lines")
    export.add_argument("target", help="folder for the profiles")
    export.add_argument("quarantine", help="Parquet table for the bad lines")

    check = add_command("check", _check)
    check.add_argument("sources", nargs="+")
    check.add_argument("--format", default="parquet")

    split = _add_source_args(add_command("split", _run_split))
    split.add_argument("accepted", help="Parquet table for the complete articles")
    split.add_argument("quarantine", help="Parquet table for the others")

    backfill = _add_source_args(add_command("backfill", _run_backfill))
    backfill.add_argument("target", help="Parquet table, divided by month")
    backfill.add_argument("--first", type=_parse_month, metavar="YYYY-MM")
    backfill.add_argument("--last", type=_parse_month, metavar="YYYY-MM")

    refresh = _add_source_args(add_command("refresh", _run_refresh))
    refresh.add_argument("changes", help="the change feed, as a Parquet table")
    refresh.add_argument("folder", help="where the profiles and their state are kept")
    refresh.add_argument(
        "--publish",
        metavar="TABLE",
        help="also write the profiles to a plain Parquet table",
    )

    stream = add_command("stream", _run_stream)
    stream.add_argument(
        "job", choices=[*_ARTICLE_STREAM_JOBS, *_CHANGE_STREAM_JOBS, "ingest"]
    )
    stream.add_argument("inbox", help="where articles, changes or export files land")
    stream.add_argument("folder", help="where the job keeps its tables and checkpoint")
    stream.add_argument(
        "--articles",
        metavar="TABLE",
        help="the collection that a change feed belongs to",
    )
    stream.add_argument(
        "--every", metavar="INTERVAL", help='keep running, for example every "1 minute"'
    )
    stream.add_argument("--files-per-batch", type=int, default=1000, metavar="N")

    query = add_command("query", _run_query)
    query.add_argument(
        "name", choices=sorted(QUERIES), metavar="name", help="see the list subcommand"
    )
    query.add_argument(
        "data_dir", help="folder with articles.parquet and the other tables"
    )
    query.add_argument("--target", metavar="TABLE", help="a new table for the result")
    query.add_argument("--target-format", default="parquet")

    subparsers.add_parser("list", help="List the ready-made queries.")
    return parser


def _add_source_args(parser: ArgumentParser) -> ArgumentParser:
    parser.add_argument(
        "source", help='the article collection; "" for a connector without paths'
    )
    parser.add_argument("--format", default="parquet")
    _add_key_value_arg(parser, "--option", "an option of the reader")
    _add_key_value_arg(
        parser,
        "--column",
        "the source's own name for a required column; empty if it has none",
    )
    parser.add_argument(
        "--documented-input",
        action="store_true",
        help="the source has the archive's layout",
    )
    return parser


def _add_key_value_arg(parser: ArgumentParser, flag: str, help_text: str) -> None:
    parser.add_argument(
        flag,
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help=help_text,
    )


def _parse_key_value(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError("expected NAME=VALUE")
    return name, value


def _parse_month(text: str) -> date:
    try:
        return date.fromisoformat(f"{text}-01")
    except ValueError:
        raise ArgumentTypeError(f"{text!r} is not a month like 2024-03") from None
