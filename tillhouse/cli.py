"""Command-line interface."""

import argparse
import inspect
import json
import uuid
from collections.abc import Sequence
from datetime import date, timedelta
from pathlib import Path

from pyspark.sql import SparkSession

from tillhouse.plans.ingest.extracts import (
    SOURCE_TABLES,
    IncrementalExtract,
    extract_tables,
)
from tillhouse.plans.jobs import JOBS
from tillhouse.plans.publishing.migration import migrate
from tillhouse.plans.refresh import STAGES, Refresh, run_refresh, stage_attempts
from tillhouse.schema.feeds import FEEDS
from tillhouse.session import build_session
from tillhouse.sources.catalog import DEFAULT_FORMAT, Catalog, run_sql
from tillhouse.sources.database import Database
from tillhouse.sources.lake import Lake
from tillhouse.streaming.jobs import STREAM_JOBS


def _create_session(options: argparse.Namespace) -> SparkSession:
    return build_session(options.local_cores)


def _cmd_list(options: argparse.Namespace) -> None:
    stream_functions = {name: job.function for name, job in STREAM_JOBS.items()}
    entries = (
        f"{command} {name}\n    {inspect.getdoc(function).splitlines()[0]}\n"
        for command, functions in (("job", JOBS), ("stream", stream_functions))
        for name, function in functions.items()
    )
    print("".join(entries), end="")


def _cmd_refresh(options: argparse.Namespace) -> None:
    lake = Lake.open(_create_session(options), options.lake)
    run = Refresh(
        lake,
        options.sources,
        options.run_id,
        options.as_of,
        table_format=options.format,
    )
    print(f"run id: {run.run_id}")
    run_refresh(run, [stage for stage in STAGES if options.stage in (None, stage.name)])
    stage_attempts(run).show(truncate=False)


def _cmd_job(options: argparse.Namespace) -> None:
    job = JOBS[options.name]
    parameters = inspect.signature(job).parameters
    if options.lake and "lake_root" not in parameters:
        raise SystemExit(
            f"{options.name} stores nothing in a lake; use --output to keep its result"
        )
    if options.masking_stage and "masking_stage" not in parameters:
        raise SystemExit(f"{options.name} takes no masking stage")
    job_kwargs = {"lake_root": options.lake, "masking_stage": options.masking_stage}
    result_df = job(
        _create_session(options),
        options.data,
        **{name: value for name, value in job_kwargs.items() if value},
    )
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(options.rows, truncate=False)


def _cmd_stream(options: argparse.Namespace) -> None:
    lake = Lake.open(_create_session(options), options.lake)
    STREAM_JOBS[options.name].start(
        lake, options.data, options.every
    ).awaitTermination()


def _build_database(url: str, options: argparse.Namespace) -> Database:
    return Database(
        url,
        json.loads(options.connection.read_text()) if options.connection else {},
        options.slices,
    )


def _cmd_extract(options: argparse.Namespace) -> None:
    lake = Lake.open(_create_session(options), options.lake)
    database = _build_database(options.url, options)
    tables = [table for table in SOURCE_TABLES if table.layout.name in options.tables]
    if not options.incremental:
        extract_tables(lake, database, tables).show(truncate=False)
        return
    for table in tables:
        extract = IncrementalExtract(lake, table, timedelta(hours=options.lookback))
        print(
            f"{table.layout.name}: finished run {extract.run(extract.source_in(database))}"
        )


def _cmd_sql(options: argparse.Namespace) -> None:
    lake = Lake.open(_create_session(options), options.lake)
    tables = {table.layout.name: table for table in SOURCE_TABLES}
    Catalog(lake).attach(FEEDS)
    for name, url in options.attach:
        if name not in tables:
            raise SystemExit(f"{name} is not one of the source tables {list(tables)}")
        _build_database(url, options).attach(
            lake.spark, tables[name].layout, tables[name].time_column
        )
    run_sql(lake.spark, options.text).show(options.rows, truncate=False)


def _cmd_migrate(options: argparse.Namespace) -> None:
    catalog = Catalog(
        Lake.open(_create_session(options), options.lake), table_format=options.format
    )
    catalog.attach(FEEDS)
    migrate(catalog).show(truncate=False)


def _add_database_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--connection",
        type=Path,
        help="a JSON file of JDBC options, such as user and password",
    )
    parser.add_argument(
        "--slices", type=int, default=8, help="the number of ranges to read in parallel"
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillhouse", description="Governed retail analytics on Spark."
    )
    parser.add_argument(
        "--local-cores", type=int, help="run on this machine, with this many cores"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    subparsers.add_parser(
        "list", help="list the batch and streaming jobs"
    ).set_defaults(run=_cmd_list)

    refresh_parser = subparsers.add_parser(
        "refresh", help="rebuild the lake from the four CSV sources"
    )
    refresh_parser.add_argument("sources", help="the folder with the CSV sources")
    refresh_parser.add_argument("lake", help="the lake's root")
    refresh_parser.add_argument(
        "--run-id",
        default=uuid.uuid4().hex,
        help="an earlier run's id, to resume that run",
    )
    refresh_parser.add_argument(
        "--stage", choices=[stage.name for stage in STAGES], help="run only this stage"
    )
    refresh_parser.add_argument(
        "--as-of",
        type=date.fromisoformat,
        default=date.today(),
        help="the day taken as today",
    )
    refresh_parser.add_argument(
        "--format", default=DEFAULT_FORMAT, help="the format of the catalog tables"
    )
    refresh_parser.set_defaults(run=_cmd_refresh)

    job_parser = subparsers.add_parser("job", help="run one batch job")
    job_parser.add_argument("name", choices=JOBS, metavar="NAME")
    job_parser.add_argument("data", help="the folder with the input tables")
    job_parser.add_argument(
        "--lake",
        help="where the job stores its tables; by default they are thrown away",
    )
    job_parser.add_argument(
        "--output",
        help="write the result to this new Parquet folder instead of showing it",
    )
    job_parser.add_argument(
        "--rows", type=int, default=20, help="the number of rows to show"
    )
    job_parser.add_argument(
        "--masking-stage",
        help="for unmasked_data_trace; in a lake's own logs it is bronze",
    )
    job_parser.set_defaults(run=_cmd_job)

    stream_parser = subparsers.add_parser(
        "stream", help="start or resume one streaming job"
    )
    stream_parser.add_argument("name", choices=STREAM_JOBS, metavar="NAME")
    stream_parser.add_argument(
        "data", help="the folder with the input tables; the streamed ones are folders"
    )
    stream_parser.add_argument("lake", help="the lake's root")
    stream_parser.add_argument(
        "--every", help="an interval such as '1 minute'; by default, catch up and end"
    )
    stream_parser.set_defaults(run=_cmd_stream)

    extract_parser = subparsers.add_parser(
        "extract", help="copy source database tables into the lake"
    )
    extract_parser.add_argument("url", help="the database's JDBC URL")
    extract_parser.add_argument("lake", help="the lake's root")
    extract_parser.add_argument(
        "tables", nargs="+", choices=[table.layout.name for table in SOURCE_TABLES]
    )
    _add_database_options(extract_parser)
    extract_parser.add_argument(
        "--incremental", action="store_true", help="append only the newly inserted rows"
    )
    extract_parser.add_argument(
        "--lookback",
        type=float,
        default=24,
        help="hours by which a row may be committed late",
    )
    extract_parser.set_defaults(run=_cmd_extract)

    sql_parser = subparsers.add_parser(
        "sql", help="answer SQL over a lake's published tables"
    )
    sql_parser.add_argument("lake", help="the lake's root")
    sql_parser.add_argument("text", help="the query")
    sql_parser.add_argument(
        "--rows", type=int, default=20, help="the number of rows to show"
    )
    attach_help = "read a source database's table where it is, as db_TABLE"
    sql_parser.add_argument(
        "--attach",
        nargs=2,
        action="append",
        default=[],
        metavar=("TABLE", "URL"),
        help=attach_help,
    )
    _add_database_options(sql_parser)
    sql_parser.set_defaults(run=_cmd_sql)

    migrate_parser = subparsers.add_parser(
        "migrate", help="move a lake's published tables to another format"
    )
    migrate_parser.add_argument("lake", help="the lake's root")
    migrate_parser.add_argument(
        "format", help="a file format that Spark can write, such as orc"
    )
    migrate_parser.set_defaults(run=_cmd_migrate)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse command-line arguments and run the selected subcommand."""
    options = _build_parser().parse_args(argv)
    options.run(options)
