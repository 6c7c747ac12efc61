"""Command-line interface. Run `python -m starload --help` for usage."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from starload.plans.directory import discover_jobs
from starload.session import build_session
from starload.sources.csv_files import CRLF
from starload.sources.database import Database, DatabaseTable
from starload.streaming.loads import load_warehouse
from starload.warehouse.bronze import TARGET_FILE_BYTES
from starload.warehouse.landing import landing_table
from starload.warehouse.layout import DateBlocks
from starload.warehouse.refresh import INGEST_MODES, Warehouse

_MEGABYTE = 2**20


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    options.command(options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="starload", description="A warehouse of vehicle sales."
    )
    parser.add_argument("--master", help="Spark master; leave out under spark-submit")
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    warehouse_args = argparse.ArgumentParser(add_help=False)
    warehouse_args.add_argument("warehouse", help="folder that holds all layers")
    warehouse_args.add_argument("--silver-schema", default="silver")
    warehouse_args.add_argument("--gold-schema", default="gold")
    warehouse_args.add_argument(
        "--block-tokens",
        type=int,
        default=DateBlocks().tokens,
        help="date tokens per partition of the fact; fixed once the fact exists",
    )
    warehouse_args.add_argument(
        "--intake",
        choices=INGEST_MODES,
        default="mark",
        help="which rows enter bronze; fixed at first",
    )
    warehouse_args.add_argument(
        "--clean",
        action="store_true",
        help="let only distinct, valid sales on; fixed at first",
    )
    file_args = argparse.ArgumentParser(add_help=False)
    file_args.add_argument(
        "inbox", help="folder with one subfolder delivery_no=N per delivery"
    )
    file_args.add_argument("--crlf", action="store_true", help="only CRLF ends a line")
    jdbc_args = argparse.ArgumentParser(add_help=False)
    jdbc_args.add_argument(
        "--jdbc-url", help="load bronze through a landing table in this database"
    )
    jdbc_args.add_argument("--jdbc-table", default="landed_sales")

    def add_command(
        name: str, command: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = commands.add_parser(name, help=command.__doc__, parents=parents)
        subparser.set_defaults(command=command)
        return subparser

    refresh = add_command("refresh", _refresh, warehouse_args, file_args, jdbc_args)
    refresh.add_argument(
        "--full", action="store_true", help="rebuild silver and the fact"
    )
    add_command("stream", _stream, warehouse_args, file_args)
    add_command("recover", _recover, warehouse_args, jdbc_args)
    add_command("withdraw", _withdraw, warehouse_args).add_argument(
        "delivery", type=int
    )
    compact = add_command("compact", _compact, warehouse_args)
    compact.add_argument("--file-mb", type=int, default=TARGET_FILE_BYTES // _MEGABYTE)
    add_command("unused", _list_unused_folders, warehouse_args)

    add_command("jobs", _list_jobs)
    run = add_command("run", _run_job)
    run.add_argument("job", choices=discover_jobs(), metavar="JOB")
    run.add_argument("data_dir", help="folder with one NAME.parquet per table")
    run.add_argument(
        "--output", help="new folder for the result; without it, a few rows are shown"
    )
    return parser


def _create_session(options: argparse.Namespace) -> SparkSession:
    return build_session(options.master)


def _build_warehouse(options: argparse.Namespace) -> Warehouse:
    return Warehouse(
        _create_session(options),
        options.warehouse,
        options.silver_schema,
        options.gold_schema,
        DateBlocks(options.block_tokens),
        intake=options.intake,
        clean=options.clean,
    )


def _get_jdbc_landing_table(options: argparse.Namespace) -> DatabaseTable | None:
    if not options.jdbc_url:
        return None
    return landing_table(
        Database(_create_session(options), options.jdbc_url), options.jdbc_table
    )


def _refresh(options: argparse.Namespace) -> None:
    """Load new deliveries into all warehouse layers and print the audit."""
    audit = _build_warehouse(options).refresh(
        options.inbox,
        full=options.full,
        line_end=CRLF if options.crlf else None,
        through=_get_jdbc_landing_table(options),
    )
    print(json.dumps(audit._asdict()))


def _stream(options: argparse.Namespace) -> None:
    """Stream unprocessed files into all warehouse layers, then stop."""
    load_warehouse(
        _build_warehouse(options), options.inbox, CRLF if options.crlf else None
    )


def _withdraw(options: argparse.Namespace) -> None:
    """Roll back one delivery from bronze, silver and the star schema."""
    _build_warehouse(options).withdraw(options.delivery)


def _recover(options: argparse.Namespace) -> None:
    """Backfill late and undated rows skipped by the watermark and print the audit."""
    print(
        json.dumps(
            _build_warehouse(options)
            .recover_late_rows(_get_jdbc_landing_table(options))
            ._asdict()
        )
    )


def _compact(options: argparse.Namespace) -> None:
    """Compact the bronze and silver files for each sale year."""
    _build_warehouse(options).compact(options.file_mb * _MEGABYTE)


def _list_unused_folders(options: argparse.Namespace) -> None:
    """List folders that are no longer referenced by any table."""
    for table in _build_warehouse(options).tables():
        for folder in table.unused_folders():
            print(folder)


def _list_jobs(_: argparse.Namespace) -> None:
    """List the available jobs."""
    for name, job in discover_jobs().items():
        print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")


def _run_job(options: argparse.Namespace) -> None:
    """Run a job on a data folder."""
    result = discover_jobs()[options.job](_create_session(options), options.data_dir)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show()
