"""The command line: run a job on a lake, or a named query on a lake or a folder of tables."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from smeltery.audits.lake import batch_status
from smeltery.operators.erasure import inactive_customers
from smeltery.plans.inference import infer_settings
from smeltery.plans.lake import Lake
from smeltery.plans.withdrawals import erase_customers, roll_back_files
from smeltery.queries.catalog import named_queries
from smeltery.queries.inputs import OBJECT_LISTING, LakeInputs
from smeltery.session import cluster_session, local_session
from smeltery.settings import SettingsError
from smeltery.sources.base import SchemaDriftError
from smeltery.sources.inventory import list_store
from smeltery.streaming.layers import stream_lake
from smeltery.streaming.runner import Schedule, run_stream
from smeltery.tables import CUSTOMERS, ORDERS

JOBS = {
    "run": Lake.run,
    "bronze": Lake.load_bronze,
    "silver": Lake.refine_silver,
    "gold": Lake.build_gold,
    "export": Lake.export_csv,
    "history": Lake.update_history,
    "star": Lake.update_star,
    "compact": Lake.compact_bronze,
    "status": Lake.backlog,
}

Job = Callable[[Lake, argparse.Namespace], object]
"""A command handler that runs against a lake and returns an optional report to print as JSON."""

_OUTPUT_HELP = "a new folder for the result as Parquet; without it, some rows are shown"


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a CLI command, creating a Spark session from the arguments if none is provided."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command == "list":
        for name, query in named_queries().items():
            print(f"{name:30} {query.__doc__.splitlines()[0]}")
        return

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("smeltery").setLevel(logging.INFO)
    spark = spark or (
        local_session(options.local) if options.local else cluster_session()
    )
    try:
        options.run(spark, options)
    except (SettingsError, SchemaDriftError) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")


def _run_job(spark: SparkSession, options: argparse.Namespace) -> None:
    report = options.job(Lake.from_file(spark, options.settings), options)
    if report is not None:
        print(json.dumps(report, default=asdict))


def _stream(lake: Lake, options: argparse.Namespace) -> None:
    run_stream(
        lake.spark,
        lambda: stream_lake(lake, Schedule(options.checkpoint, options.every)),
    )


def _erase(lake: Lake, options: argparse.Namespace) -> None:
    if options.ids:
        erase_customers(lake, lake.spark.read.parquet(options.ids))
    else:
        inputs = LakeInputs(lake)
        erase_customers(
            lake,
            inactive_customers(
                inputs.bronze(CUSTOMERS), inputs.bronze(ORDERS), options.inactive
            ),
        )


def _audit(lake: Lake, options: argparse.Namespace) -> None:
    _write_or_show(batch_status(lake).orderBy("table_name", "batch"), options.output)


def _infer(lake: Lake, options: argparse.Namespace) -> dict:
    return infer_settings(LakeInputs(lake).csv_files())


def _run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    query = named_queries()[options.name]
    params = dict(options.parameters)
    _, _, *supported_params = inspect.signature(query).parameters
    if unknown_params := sorted(params.keys() - supported_params):
        raise SettingsError(
            f"{options.name} takes the parameters {supported_params}, not {unknown_params}"
        )
    _write_or_show(query(spark, options.data, **params), options.output)


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show()


def _write_inventory(spark: SparkSession, options: argparse.Namespace) -> None:
    list_store(spark, options.store).write.parquet(f"{options.folder}/{OBJECT_LISTING}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="smeltery", description=__doc__)
    parser.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="run on this machine instead of under spark-submit",
    )
    commands = parser.add_subparsers(dest="command", required=True, metavar="command")

    def add_job(name: str, description: str, job: Job) -> argparse.ArgumentParser:
        command = commands.add_parser(name, help=description.splitlines()[0])
        command.add_argument("settings", help="path or URI of the JSON settings")
        command.set_defaults(run=_run_job, job=job)
        return command

    for name, job in JOBS.items():
        add_job(name, job.__doc__, lambda lake, options: JOBS[options.command](lake))
    redo = add_job(
        "redo", Lake.redo.__doc__, lambda lake, options: lake.redo(options.batches)
    )
    redo.add_argument("batches", nargs="+", metavar="batch")
    recall = add_job(
        "recall",
        "Take files back out.",
        lambda lake, options: roll_back_files(lake, options.stamps),
    )
    recall.add_argument(
        "stamps",
        nargs="+",
        metavar="stamp",
        help="a file's stamp, or the start of several",
    )
    erase = add_job(
        "erase", "Blank customers' personal details.", _erase
    ).add_mutually_exclusive_group(required=True)
    erase.add_argument("--ids", help="a Parquet table with the column customer_id")
    erase.add_argument(
        "--inactive",
        type=int,
        metavar="BATCHES",
        help="those who are in none of the last batches",
    )
    audit = add_job(
        "audit", "Tell how far each batch is, and which files are not loaded.", _audit
    )
    audit.add_argument("--output", help=_OUTPUT_HELP)
    add_job(
        "infer",
        "Propose the settings under which every delivered CSV cell is readable.",
        _infer,
    )
    stream = add_job("stream", stream_lake.__doc__, _stream)
    stream.add_argument("checkpoint", help="the stream's own folder on shared storage")
    stream.add_argument(
        "--every",
        metavar="INTERVAL",
        help="such as '5 minutes'; without it, stop when drained",
    )

    commands.add_parser("list", help="List the named queries.")
    query = commands.add_parser("query", help="Run a named query.")
    query.set_defaults(run=_run_query)
    query.add_argument(
        "name",
        choices=named_queries(),
        metavar="name",
        help="as shown by the list command",
    )
    query.add_argument(
        "data", help="a folder of input tables, or a lake's JSON settings"
    )
    query.add_argument("--output", help=_OUTPUT_HELP)
    query.add_argument(
        "--set",
        dest="parameters",
        nargs=2,
        action="append",
        default=[],
        metavar=("PARAMETER", "VALUE"),
        help="a parameter of the query, such as a model's held_out_from",
    )

    inventory = commands.add_parser(
        "inventory", help="List a store's files, for the queries that audit folders."
    )
    inventory.set_defaults(run=_write_inventory)
    inventory.add_argument(
        "store", help="path or URI of the folder that holds the layers"
    )
    inventory.add_argument(
        "folder", help="the folder of input tables to add the listing to"
    )
    return parser
