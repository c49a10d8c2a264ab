"""Command-line interface: ``python -m jobmart <command>``.

The exit code is 0 on success, 1 on failure, 2 on a usage error, and 3 if another writer holds the
warehouse lock.
"""

import argparse
import inspect
import logging
import os
import sys
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from jobmart.plans import daily
from jobmart.plans.export import export
from jobmart.plans.ingest import load_folder, load_snapshot
from jobmart.plans.retention import reclaim, withdraw_snapshots
from jobmart.plans.sync import download
from jobmart.registry import all_jobs
from jobmart.session import build_session
from jobmart.sources.folders import Directory, open_folder
from jobmart.sources.lock import LockHeldError, writer_lock
from jobmart.sources.star import Selection
from jobmart.sources.warehouse import Warehouse, open_tables
from jobmart.streaming.archives import ArchiveIngest

log = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("jobmart").setLevel(logging.INFO)
    if options.command is _list_jobs:
        return _list_jobs()
    try:
        spark = SparkSession.getActiveSession() or build_session()
        return options.command(spark, options) or daily.EXIT_OK
    except LockHeldError as exc:
        log.error("%s", exc)
        return daily.EXIT_LOCKED
    except Exception:
        log.exception("the command failed")
        return daily.EXIT_FAILED


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="jobmart", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable, *positional: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        for argument in positional:
            subparser.add_argument(argument)
        return subparser

    add_command("init", _init, "warehouse")
    add_command("sync", _sync)
    add_command("jobs", _list_jobs)
    add_command("download", _download, "folder", "landing").add_argument("--region")
    watch_cmd = add_command("watch", _watch, "warehouse", "folder", "state_dir")
    watch_cmd.add_argument(
        "--every", type=pd.Timedelta, help='keep running, such as "10 minutes"'
    )
    group = add_command("remove", _remove, "warehouse").add_mutually_exclusive_group(
        required=True
    )
    group.add_argument("--snapshots", nargs="+")
    group.add_argument("--keep-months", type=int)
    unused_cmd = add_command("unused", _unused, "warehouse")
    load_cmd = add_command(
        "load-snapshot", _load_snapshot, "warehouse", "folder", "snapshot_id"
    )
    load_folder_cmd = add_command("load-folder", _load_folder, "warehouse", "folder")
    load_folder_cmd.add_argument("--snapshots", nargs="+")
    for cmd in (load_cmd, load_folder_cmd):
        cmd.add_argument(
            "--overwrite", action="store_true", help="replace stored snapshots"
        )
    export_cmd = add_command("export", _export, "data_dir", "target")
    for name, value_type in (
        ("snapshots", str),
        ("regions", str),
        ("years", int),
        ("months", int),
    ):
        export_cmd.add_argument(f"--{name}", nargs="+", type=value_type)
    sql_cmd = add_command("sql", _sql, "data_dir", "statement")
    sql_cmd.add_argument(
        "parameters", nargs="*", help="the values for each ? in the statement"
    )
    run_cmd = add_command("run", _run)
    run_cmd.add_argument(
        "job", choices=all_jobs(), metavar="job", help="see the command jobs"
    )
    run_cmd.add_argument("data_dir")
    for cmd in (sql_cmd, run_cmd, unused_cmd):
        cmd.add_argument(
            "--output", help="write the result as Parquet instead of showing it"
        )
    return parser


def _init(spark: SparkSession, options: argparse.Namespace) -> None:
    """Create the warehouse tables if they do not exist."""
    Warehouse.initialise(spark, options.warehouse)


def _sync(spark: SparkSession, _: argparse.Namespace) -> int:
    """Fetch and load new deliveries: set JOBMART_REMOTE, JOBMART_LANDING and JOBMART_WAREHOUSE."""
    return daily.daily_sync(spark, os.environ).exit_code


def _download(spark: SparkSession, options: argparse.Namespace) -> None:
    """Mirror a folder's complete deliveries into a landing directory, without loading them."""
    download(
        open_folder(spark, options.folder),
        Directory(spark, options.landing),
        options.region,
    )


def _watch(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load each delivery in a folder once all three of its archives have arrived."""
    with _open_locked_warehouse(spark, options.warehouse) as warehouse:
        job = ArchiveIngest(
            open_folder(spark, options.folder), warehouse, options.state_dir
        )
        if options.every:
            job.watch(options.every.total_seconds())
        else:
            job.catch_up()


def _load_snapshot(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load one delivery from a folder of archives, failing on error."""
    with _open_locked_warehouse(spark, options.warehouse) as warehouse:
        print(
            load_snapshot(
                warehouse, options.folder, options.snapshot_id, options.overwrite
            )
        )


def _load_folder(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load the deliveries in a folder of archives, skipping invalid ones."""
    with _open_locked_warehouse(spark, options.warehouse) as warehouse:
        report = load_folder(
            warehouse, options.folder, options.snapshots, options.overwrite
        )
    report.groupBy("status").count().show()


def _remove(spark: SparkSession, options: argparse.Namespace) -> None:
    """Remove the given snapshots, or all but the latest months."""
    with _open_locked_warehouse(spark, options.warehouse) as warehouse:
        withdraw_snapshots(warehouse, options.snapshots, options.keep_months)


def _unused(spark: SparkSession, options: argparse.Namespace) -> None:
    """List folders left by replaced snapshots and failed loads, which can be deleted."""
    _write_or_show(
        reclaim(Warehouse(spark, options.warehouse)).drop("freed"), options.output
    )


def _export(spark: SparkSession, options: argparse.Namespace) -> None:
    """Export the denormalised postings, skills and companies tables."""
    selection = Selection(
        options.snapshots, options.regions, options.years, options.months
    )
    exported = export(open_tables(spark, options.data_dir), options.target, selection)
    for name, df in exported._asdict().items():
        log.info("%s: %d rows", name, df.count())


def _sql(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a SQL statement over the warehouse's tables."""
    tables = open_tables(spark, options.data_dir)
    _write_or_show(tables.sql(options.statement, *options.parameters), options.output)


def _run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a built-in job with its default arguments."""
    _write_or_show(all_jobs()[options.job](spark, options.data_dir), options.output)


def _list_jobs() -> int:
    """List the built-in jobs."""
    summaries = {
        name: inspect.getdoc(job).splitlines()[0] for name, job in all_jobs().items()
    }
    sys.stdout.write(
        "".join(f"{name:28} {summary}\n" for name, summary in summaries.items())
    )
    return daily.EXIT_OK


@contextmanager
def _open_locked_warehouse(
    spark: SparkSession, warehouse_dir: str
) -> Iterator[Warehouse]:
    with writer_lock(daily.get_lock_folder(spark, warehouse_dir, os.environ)):
        yield Warehouse.initialise(spark, warehouse_dir)


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(50, truncate=60)
