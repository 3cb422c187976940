"""CLI for running warehouse refreshes, individual stages, checks, queries, and incremental or streaming updates.

Exit codes for schedulers: 0 on success, 1 if the job failed, 2 for an invalid argument or missing input,
and 3 if the job completed but a data quality check failed.
"""

import argparse
import logging
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from ordermill.plans import audits
from ordermill.plans.layers import build_layer, load_raw_tables, open_warehouse
from ordermill.plans.quarantine import quarantine_and_publish
from ordermill.plans.refresh import run_refresh
from ordermill.plans.restatement import restate_marts
from ordermill.plans.warehouse import CHECK_RESULTS, Warehouse
from ordermill.quality.declared import CHECK_KEY, all_passed
from ordermill.registry import CHECK_SUITES, INCREMENTAL_JOBS, QUERIES, STREAMS
from ordermill.session import build_session, local_session
from ordermill.sources.scratch import materialize, release_scratch, scratch_root
from ordermill.sources.stored_table import StoredTable
from ordermill.sources.tables import MissingRelations, Source
from ordermill.streaming.arrivals import read_file_stream

log = logging.getLogger(__name__)

OK, BAD_INPUT, CHECKS_FAILED = 0, 2, 3

_LAYER_AUDITS = {
    "staging": audits.staging_audit,
    "intermediate": audits.intermediate_audit,
    "marts": audits.mart_audit,
}


def _print_rows(df: DataFrame, limit: int = 100) -> None:
    """Print up to ``limit`` rows, formatting doubles without scientific notation."""
    formatted = {
        name: expr(f"format_number({name}, '0.####')")
        for name, dtype in df.dtypes
        if dtype == "double"
    }
    df.withColumns(formatted).show(limit, truncate=False)


def _resolve_source(spark: SparkSession, args: argparse.Namespace) -> Source:
    return args.tables or Warehouse(spark, args.warehouse).snapshot()


def _refresh(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run the daily refresh: load, build every layer, run checks, and summarise. Rerun to resume."""
    refresh = run_refresh(spark, args.export, args.warehouse, dict(args.file))
    _print_rows(
        refresh.summary()
        if refresh.passed
        else refresh.checks().filter("NOT passed").orderBy(*CHECK_KEY)
    )
    return OK if refresh.passed else CHECKS_FAILED


def _load(spark: SparkSession, args: argparse.Namespace) -> int:
    """Replace the raw tables with a CSV export."""
    _print_rows(load_raw_tables(spark, args.export, args.warehouse, dict(args.file)))
    return OK


def _build(spark: SparkSession, args: argparse.Namespace) -> int:
    """Build one layer from its upstream layers."""
    warehouse = open_warehouse(spark, args.warehouse)
    build_layer(warehouse, args.layer)
    _print_rows(_LAYER_AUDITS[args.layer](warehouse))
    return OK


def _quarantine(spark: SparkSession, args: argparse.Namespace) -> int:
    """Quarantine loaded rows that fail the checks, and publish the marts from the valid rows."""
    warehouse = open_warehouse(spark, args.warehouse)
    _print_rows(quarantine_and_publish(spark, warehouse).orderBy("relation", "outcome"))
    return OK if all_passed(warehouse[CHECK_RESULTS]) else CHECKS_FAILED


def _restate(spark: SparkSession, args: argparse.Namespace) -> int:
    """Restate the marts with data that arrived after the export, and show the changed rows."""
    _print_rows(restate_marts(spark, args.tables, args.warehouse), args.rows)
    return OK


def _check(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run a suite of data quality checks."""
    report_df = materialize(
        CHECK_SUITES[args.suite](spark, _resolve_source(spark, args))
    )
    _print_rows(report_df.orderBy("passed", "relation", "check_name"))
    return OK if all_passed(report_df) else CHECKS_FAILED


def _query(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run a query, and show its first rows or write the full result."""
    result_df = QUERIES[args.name](spark, _resolve_source(spark, args))
    if args.output:
        result_df.write.parquet(args.output)
    else:
        _print_rows(result_df, args.rows)
    return OK


def _update(spark: SparkSession, args: argparse.Namespace) -> int:
    """Incrementally merge records received since the last export into a stored table."""
    if args.warehouse and args.name != "monthly_revenue":
        log.error("Only monthly_revenue is published in a warehouse")
        return BAD_INPUT
    job_kwargs = (
        {"warehouse": Warehouse(spark, args.warehouse)} if args.warehouse else {}
    )
    _print_rows(
        INCREMENTAL_JOBS[args.name](spark, args.tables, args.location, **job_kwargs),
        args.rows,
    )
    return OK


def _stream(spark: SparkSession, args: argparse.Namespace) -> int:
    """Update a live table by streaming Parquet files from a landing directory."""
    job = STREAMS[args.name]
    if job.reads_static_tables and not args.tables:
        log.error("%s needs --tables", args.name)
        return BAD_INPUT
    streams = [
        read_file_stream(spark, f"{args.landing}/{table}", table)
        for table in job.streamed_tables
    ]
    static_sources = [args.tables] if job.reads_static_tables else []
    live_table = job.define(*streams, *static_sources, args.location)
    if args.every:
        live_table.start(processingTime=args.every).awaitTermination()
    else:
        _print_rows(live_table.catch_up(), args.rows)
    return OK


def _superseded(spark: SparkSession, args: argparse.Namespace) -> int:
    """List the directories of superseded table versions, for a retention job to delete."""
    store = (
        StoredTable(spark, args.table)
        if args.table
        else Warehouse(spark, args.warehouse)
    )
    for version in store.superseded():
        print(version.path)
    return OK


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return key, value


_KEY_VALUE_OPTION = {"type": _parse_key_value, "action": "append", "default": []}
_OPTIONS = {
    "--local": {
        "type": int,
        "metavar": "CORES",
        "help": "run on this machine instead of a cluster",
    },
    "--conf": {
        **_KEY_VALUE_OPTION,
        "metavar": "KEY=VALUE",
        "help": "a Spark setting, overriding a recommended one",
    },
    "--export": {"help": "a folder of <table>.csv"},
    "--file": {
        **_KEY_VALUE_OPTION,
        "metavar": "TABLE=FILE_NAME",
        "help": "an export that has another name",
    },
    "--warehouse": {"help": "the warehouse's folder"},
    "--tables": {"help": "a folder of <table>.parquet"},
    "--table": {
        "help": "a folder of numbered versions, as an update or a stream keeps it"
    },
    "--landing": {"help": "holds one folder per streamed table"},
    "--location": {"help": "where the job keeps its table"},
    "--every": {
        "metavar": "INTERVAL",
        "help": "keep running, with a batch every '5 minutes', say",
    },
    "--output": {"help": "a new folder for the result, as Parquet"},
    "--rows": {"type": int, "default": 20, "help": "how many rows to show"},
}


def _format_query_list() -> str:
    return "queries:\n" + "\n".join(
        f"  {name:30}{query.__doc__.splitlines()[0]}" for name, query in QUERIES.items()
    )


def parse_arguments(argv: Sequence[str] | None = None) -> argparse.Namespace:
    """Parse the subcommand and its options."""
    parser = argparse.ArgumentParser(prog="ordermill", description=__doc__)
    for option in ("--local", "--conf"):
        parser.add_argument(option, **_OPTIONS[option])
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler, required=(), one_of=(), optional=(), epilog=None
    ) -> argparse.ArgumentParser:
        help_kwargs = {
            "help": handler.__doc__,
            "description": handler.__doc__,
            "epilog": epilog,
        }
        subparser = subparsers.add_parser(
            name, **help_kwargs, formatter_class=argparse.RawDescriptionHelpFormatter
        )
        subparser.set_defaults(run=handler)
        if one_of:
            group = subparser.add_mutually_exclusive_group(required=True)
            for option in one_of:
                group.add_argument(option, **_OPTIONS[option])
        for option in (*required, *optional):
            subparser.add_argument(
                option, required=option in required, **_OPTIONS[option]
            )
        return subparser

    source_options = ["--warehouse", "--tables"]
    add_command("refresh", _refresh, ["--export", "--warehouse"], optional=["--file"])
    add_command("load", _load, ["--export", "--warehouse"], optional=["--file"])
    add_command("build", _build, ["--warehouse"]).add_argument(
        "layer", choices=_LAYER_AUDITS
    )
    add_command("quarantine", _quarantine, ["--warehouse"])
    add_command("restate", _restate, ["--tables", "--warehouse"], optional=["--rows"])
    add_command("check", _check, one_of=source_options).add_argument(
        "suite", choices=CHECK_SUITES
    )
    query = add_command(
        "query",
        _query,
        one_of=source_options,
        optional=["--output", "--rows"],
        epilog=_format_query_list(),
    )
    query.add_argument("name", choices=QUERIES, metavar="NAME")
    update = add_command(
        "update",
        _update,
        ["--tables", "--location"],
        optional=["--warehouse", "--rows"],
    )
    update.add_argument("name", choices=INCREMENTAL_JOBS)
    stream = add_command(
        "stream",
        _stream,
        ["--landing", "--location"],
        optional=["--tables", "--every", "--rows"],
    )
    stream.add_argument("name", choices=STREAMS)
    add_command("superseded", _superseded, one_of=["--warehouse", "--table"])
    return parser.parse_args(argv)


def execute(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run a parsed command in the given session and return its exit code."""
    try:
        return args.run(spark, args)
    except (FileNotFoundError, MissingRelations, AnalysisException) as error:
        if (
            isinstance(error, AnalysisException)
            and error.getCondition() != "PATH_NOT_FOUND"
        ):
            raise
        log.error("%s", error)
        return BAD_INPUT


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command in its own Spark session and clean up its scratch space afterwards."""
    args = parse_arguments(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("ordermill").setLevel(logging.INFO)
    settings = dict(args.conf)
    with (
        local_session(args.local, settings)
        if args.local
        else build_session(settings=settings)
    ) as spark:
        log.info("Scratch space: %s", scratch_root(spark))
        try:
            return execute(spark, args)
        finally:
            release_scratch(spark)
