"""Command-line interface. Run ``python -m tillhouse COMMAND``, or pass ``__main__.py`` to ``spark-submit``."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from tillhouse.analytics.kpis import dashboard_page
from tillhouse.errors import DataQualityError
from tillhouse.plans import inputs
from tillhouse.plans.registry import JOBS, run_job
from tillhouse.rules import DEFAULT_RULES, Rules
from tillhouse.scratch import short_lived_stages, stage
from tillhouse.session import create_session_builder
from tillhouse.sources.catalog import resume_swap, read_warehouse
from tillhouse.sources.jdbc import Database, write_verified
from tillhouse.sources.journal import Journal
from tillhouse.sources.sql_dump import write_sql_dump
from tillhouse.sources.sql_restore import restore_dump
from tillhouse.sources.tables import CATALOG_PREFIX, read_tables, write_table
from tillhouse.streaming import live, runner
from tillhouse.warehouse import releases, resumable, upkeep
from tillhouse.warehouse.load import InputOptions, ingest_files, run_etl
from tillhouse.warehouse.merge import merge_feed


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. On a data or configuration error, print a message and exit with status 1."""
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    try:
        arguments.action(arguments)
    except (AnalysisException, DataQualityError, OSError, ValueError) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")


def _etl(arguments: argparse.Namespace) -> None:
    """Load sales CSV files into a catalog database and optionally export the tables to a CSV directory."""
    formats = arguments.file_formats or ()
    input_options = InputOptions(
        arguments.extra_columns, formats, arguments.gate, arguments.multi_line
    )
    etl_args = (
        arguments.input,
        arguments.database,
        arguments.csv_dir,
        _build_rules(arguments),
        input_options,
    )
    reports = run_etl(
        _spark(), *etl_args, strict=arguments.strict, allow_empty=arguments.allow_empty
    ).reports
    reports["cleaning_audit"].orderBy("step").show(truncate=False)
    reports["row_counts"].orderBy("table_name").show(truncate=False)
    reports["quality_report"].show(truncate=False, vertical=True)
    if "failed_lines" in reports:
        print(
            f"{reports['failed_lines'].count()} unreadable lines are in {arguments.database}._failed_lines"
        )


def _finish_load(arguments: argparse.Namespace) -> None:
    """Finish a load or restore that was interrupted while swapping in its verified tables."""
    print(
        f"Tables put in place: {', '.join(resume_swap(_spark(), arguments.database)) or 'none'}"
    )


def _ingest(arguments: argparse.Namespace) -> None:
    """Ingest sales CSV files into a directory's raw lines table, for the staged load and jobs that read raw lines."""
    for name, table in ingest_files(
        _spark(), arguments.input, arguments.data_dir
    ).items():
        print(f"{name}: {table.count()} rows")


def _dump(arguments: argparse.Namespace) -> None:
    """Dump a catalog database as a MySQL script."""
    spark = _spark()
    tables = read_warehouse(spark, arguments.database)
    write_sql_dump(spark, tables, arguments.output_dir)
    print(f"Dumped {', '.join(tables)} to {arguments.output_dir}")


def _restore(arguments: argparse.Namespace) -> None:
    """Restore a catalog database from a MySQL script written by the dump command."""
    print(
        f"Restored {', '.join(restore_dump(_spark(), arguments.dump_dir, arguments.database))}"
    )


def _kpis(arguments: argparse.Namespace) -> None:
    """Show the dashboard KPIs for the given filters: in total, and by country, day and product."""
    spark = _spark()
    tables = read_tables(spark, CATALOG_PREFIX + arguments.database)
    with short_lived_stages(spark):
        page = stage(
            dashboard_page(
                tables, arguments.countries, arguments.years, arguments.months
            )
        )
        for panel in ("total", "country", "date", "product"):
            page.filter(page.panel == panel).orderBy(page.revenue.desc(), "label").show(
                arguments.rows, truncate=False
            )


def _push(arguments: argparse.Namespace) -> None:
    """Copy a catalog database into a relational database, replacing its tables."""
    properties = (
        json.loads(Path(arguments.properties).read_text())
        if arguments.properties
        else {}
    )
    spark = _spark()
    tables = write_verified(
        spark,
        read_warehouse(spark, arguments.database),
        Database(arguments.url, properties),
    )
    print(f"Loaded and verified {', '.join(tables)}")


def _staged_load(arguments: argparse.Namespace) -> None:
    """Start or resume a load of raw lines that publishes all five tables atomically."""
    rules = _build_rules(arguments)
    raw_lines = inputs.raw_lines(_spark(), arguments.data_dir)
    stages = resumable.run_staged_load(
        raw_lines,
        arguments.warehouse_dir,
        arguments.run_id,
        rules,
        arguments.stop_after,
    )
    print(f"Stages carried out: {', '.join(stages) or 'none'}")
    _print_release(arguments)


def _clone(arguments: argparse.Namespace) -> None:
    """Publish a writable shallow clone of a stored warehouse, without copying its data."""
    releases.clone_warehouse(_spark(), arguments.data_dir, arguments.warehouse_dir)
    _print_release(arguments)


def _merge(arguments: argparse.Namespace) -> None:
    """Merge a feed of new and corrected invoices into a published warehouse."""
    rules = _build_rules(arguments)
    quarantined = merge_feed(
        inputs.read_feed(_spark(), arguments.data_dir), arguments.warehouse_dir, rules
    )
    print(f"Merged the feed; {quarantined.count()} lines were quarantined")
    _print_release(arguments)


def _repair(arguments: argparse.Namespace) -> None:
    """Repair incorrect derived amounts and missing dimension members in a published warehouse."""
    upkeep.repair_warehouse(_spark(), arguments.warehouse_dir)
    _print_release(arguments)


def _compact(arguments: argparse.Namespace) -> None:
    """Compact a published warehouse into a small number of sorted files."""
    upkeep.compact_warehouse(_spark(), arguments.warehouse_dir)
    _print_release(arguments)


def _roll_back(arguments: argparse.Namespace) -> None:
    """Roll back a warehouse by republishing an earlier release."""
    releases.roll_back(_spark(), arguments.warehouse_dir, arguments.release)
    _print_release(arguments)


def _stream(arguments: argparse.Namespace) -> None:
    """Run a streaming job on files arriving in a directory, resuming from its checkpoint."""
    spark = _spark()
    warehouse = read_tables(spark, arguments.warehouse) if arguments.warehouse else None
    writer = live.create_stream_writer(
        spark,
        arguments.job,
        arguments.inbox,
        arguments.output_dir,
        warehouse,
        _build_rules(arguments),
    )
    if arguments.every:
        runner.start(
            spark, writer.trigger(processingTime=arguments.every)
        ).awaitTermination()
    else:
        runner.catch_up(spark, writer)


def _run(arguments: argparse.Namespace) -> None:
    """Run a job and show the first rows of its result."""
    spark = _spark()
    options = dict(arguments.set)
    rules = _build_rules(arguments)
    if rules != DEFAULT_RULES:
        options["rules"] = rules
    with short_lived_stages(spark):
        result = run_job(
            spark, arguments.job, arguments.data_dir, arguments.output_dir, **options
        )
        if arguments.output_dir:
            result = write_table(
                result, arguments.output_dir, f"{arguments.job}_result"
            )
        result.show(truncate=40)


def _jobs(_: argparse.Namespace) -> None:
    """List the jobs available to the run command."""
    for name, job in JOBS.items():
        print(f"{name:30} {inspect.getdoc(job).splitlines()[0]}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillhouse", description="Build and analyse a retail sales warehouse."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, action: Callable[[argparse.Namespace], None], *positionals: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        for positional in positionals:
            subparser.add_argument(positional)
        return subparser

    etl = add_command("etl", _etl, "input", "database")
    etl.add_argument("csv_dir", nargs="?")
    etl.add_argument(
        "--allow-empty",
        action="store_true",
        help="replace the warehouse even if no line is kept",
    )
    etl.add_argument(
        "--gate",
        action="store_true",
        help="try each file by itself, and load only the usable ones",
    )
    etl.add_argument(
        "--extra-columns",
        action="store_true",
        help="admit further columns, which may differ by file",
    )
    etl.add_argument(
        "--file-formats",
        nargs="+",
        help="Spark patterns for sale times; each file gets its best fit",
    )
    etl.add_argument(
        "--strict",
        action="store_true",
        help="stop, before any write, if a kept line has a bad date",
    )
    etl.add_argument(
        "--multi-line",
        action="store_true",
        help="admit quoted line breaks and further columns",
    )
    add_command("ingest", _ingest, "input", "data_dir")
    add_command("dump", _dump, "database", "output_dir")
    add_command("restore", _restore, "dump_dir", "database")
    add_command("finish-load", _finish_load, "database")
    kpis = add_command("kpis", _kpis, "database")
    kpis.add_argument("--countries", nargs="+", default=())
    kpis.add_argument("--years", nargs="+", type=int, default=())
    kpis.add_argument("--months", nargs="+", type=int, default=())
    kpis.add_argument(
        "--rows", type=int, default=20, help="how many rows of each panel to show"
    )
    push = add_command("push", _push, "database", "url")
    push.add_argument(
        "--properties", help="a JSON file of JDBC properties, such as user and password"
    )
    staged_load = add_command(
        "staged-load", _staged_load, "data_dir", "warehouse_dir", "run_id"
    )
    staged_load.add_argument(
        "--stop-after", choices=resumable.STAGES, default=resumable.PUBLISH_STAGE
    )
    merge = add_command("merge", _merge, "data_dir", "warehouse_dir")
    add_command("clone", _clone, "data_dir", "warehouse_dir")
    add_command("repair", _repair, "warehouse_dir")
    add_command("compact", _compact, "warehouse_dir")
    add_command("roll-back", _roll_back, "warehouse_dir").add_argument(
        "release", type=int
    )
    stream = add_command("stream", _stream)
    stream.add_argument("job", choices=live.STREAM_NAMES)
    stream.add_argument("inbox")
    stream.add_argument("output_dir")
    stream.add_argument(
        "--warehouse", help="the stored warehouse, for the jobs that consult it"
    )
    stream.add_argument(
        "--every",
        help="keep running, and look for new files this often, such as '1 minute'",
    )
    run = add_command("run", _run)
    run.add_argument("job", choices=JOBS, metavar="job")
    run.add_argument(
        "data_dir",
        help="a folder of Parquet tables, a published warehouse, or catalog:DATABASE",
    )
    run.add_argument(
        "--output-dir",
        help="where to keep the result and the tables that the job writes",
    )
    run.add_argument(
        "--set",
        type=_parse_option,
        action="append",
        default=[],
        help="a job's option, such as margin=0.3",
    )
    add_command("jobs", _jobs)
    for command_parser in (etl, staged_load, merge, stream, run):
        command_parser.add_argument(
            "--margin",
            type=float,
            default=DEFAULT_RULES.margin,
            help="the assumed gross margin",
        )
        command_parser.add_argument(
            "--timestamp-format",
            help="a Spark pattern for sale times, such as 'M/d/yyyy H:mm'",
        )
    return parser


def _parse_option(text: str) -> tuple[str, object]:
    """Parse ``name=value``, decoding the value as JSON and falling back to the raw string."""
    name, value = text.split("=", 1)
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _print_release(arguments: argparse.Namespace) -> None:
    print(
        f"Latest release: {Journal(_spark(), arguments.warehouse_dir).number or 'none'}"
    )


def _build_rules(arguments: argparse.Namespace) -> Rules:
    return Rules(margin=arguments.margin, timestamp_format=arguments.timestamp_format)


def _spark() -> SparkSession:
    """Return the active SparkSession, or create one with a persistent Hive catalog."""
    return (
        SparkSession.getActiveSession()
        or create_session_builder().enableHiveSupport().getOrCreate()
    )
