"""Command-line interface for all batch jobs, streaming jobs and named queries."""

import argparse
import inspect
import json
import logging
import tomllib
from collections.abc import Callable, Mapping, Sequence
from dataclasses import fields
from datetime import date
from typing import Any, get_args, get_origin

from pyspark.sql.types import StructType

from tillflow.plans.traffic import load_traffic_day
from tillflow.queries.shared import SETTINGS_OPTION
from tillflow.registry import BATCH_JOBS, STREAM_JOBS, discover_queries
from tillflow.session import build_session
from tillflow.settings import SECOND_MS, Settings
from tillflow.sinks.console import follow, preview
from tillflow.streaming.declared import DeclaredTable, capture_table
from tillflow.streaming.job import Consumer, StreamJob, run_stages
from tillflow.streaming.live import Running, build_warehouse_stages
from tillflow.warehouse import TOPIC_FAMILIES, INPUTS, OUTPUTS, Warehouse

_DIRECTORY_OPTIONS = {
    "input": "folder of the input tables",
    "output": "folder for topics, tables and models",
    "state": "folder for the saved positions and state of streams",
}
_SETTING_NAMES = [field.name for field in fields(Settings)]


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillflow").setLevel(logging.INFO)
    try:
        options = _merge_options(args)
        args.overrides = {
            name: options[name] for name in _SETTING_NAMES if name in options
        }
        settings = Settings(**args.overrides)
        directories = [options.get(name) for name in _DIRECTORY_OPTIONS]
        house = Warehouse(
            build_session(master=args.master),
            *directories,
            settings,
            options["locations"],
        )
    except (OSError, ValueError) as exc:
        parser.error(str(exc))
    args.run(house.layered() if args.layered else house, args)


def _run_batch(house: Warehouse, given: argparse.Namespace) -> None:
    for name in given.jobs:
        BATCH_JOBS[name](house)


def _load_day(house: Warehouse, given: argparse.Namespace) -> None:
    load_traffic_day(house, given.day)


def _run_streams(house: Warehouse, given: argparse.Namespace) -> None:
    _run_stages(
        [[STREAM_JOBS[name](house)] for name in given.jobs]
        or build_warehouse_stages(house),
        given,
    )


def _run_capture(house: Warehouse, given: argparse.Namespace) -> None:
    table_spec = DeclaredTable(
        house.settings.database,
        given.table,
        StructType.fromDDL(given.columns),
        given.key,
    )
    snapshot_df = house.spark.read.parquet(given.snapshot) if given.snapshot else None
    _run_stages([[capture_table(house, table_spec, snapshot_df)]], given)


def _run_stages(
    stages: Sequence[Sequence[StreamJob]], given: argparse.Namespace
) -> None:
    if given.drain or given.catch_up:
        run_stages(stages, drain=given.drain)
    else:
        with Running(stages, given.trigger_ms) as supervisor:
            supervisor.supervise()


def _advance_consumers(house: Warehouse, given: argparse.Namespace) -> None:
    for name in given.jobs:
        Consumer(house, name).advance(given.to_ms)


def _run_query(house: Warehouse, given: argparse.Namespace) -> None:
    house.spark.conf.set(SETTINGS_OPTION, json.dumps(given.overrides))
    try:
        result_df = discover_queries()[given.name](house.spark, house.input_dir)
    finally:
        house.spark.conf.unset(SETTINGS_OPTION)
    if house.output_dir:
        result_df.write.parquet(house.location(given.name))
    else:
        preview(result_df, given.name)


def _show(house: Warehouse, given: argparse.Namespace) -> None:
    if given.follow:
        topic = house.topic(given.name)
        follow(topic.stream(after=topic.end()), given.name).awaitTermination()
    else:
        preview(house.read(given.name), given.name)


def _merge_options(given: argparse.Namespace) -> dict[str, Any]:
    """Merge the settings file with CLI overrides, raising ValueError for unknown or missing settings."""
    options: dict[str, Any] = {}
    if given.settings:
        with open(given.settings, "rb") as file:
            options = tomllib.load(file)
    known = {*_DIRECTORY_OPTIONS, *_SETTING_NAMES}
    if unknown := options.keys() - known - {"locations"}:
        raise ValueError(f"unknown settings: {', '.join(sorted(unknown))}")
    options |= {
        name: value
        for name, value in vars(given).items()
        if name in known and value is not None
    }
    if missing := [name for name in given.needs if not options.get(name)]:
        raise ValueError(f"missing settings: {', '.join(missing)}")
    options["locations"] = options.get("locations", {}) | dict(given.location)
    return {
        name: tuple(value) if isinstance(value, list) else value
        for name, value in options.items()
    }


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillflow", description="A real-time warehouse for an online shop."
    )
    parser.set_defaults(jobs=[], location=[], layered=False)
    subparsers = parser.add_subparsers(required=True)
    general_parser = _general_options()
    connector_parser = _connector_options()

    def add_command(
        name: str,
        help_text: str,
        handler: Callable,
        required_dirs: str,
        parents: list,
        registry: Mapping[str, Callable] | None = None,
    ) -> argparse.ArgumentParser:
        epilog_lines = (
            f"  {job}: {inspect.getdoc(function).splitlines()[0]}"
            for job, function in (registry or {}).items()
        )
        subparser = subparsers.add_parser(
            name,
            help=help_text,
            parents=[general_parser, *parents],
            epilog="\n".join(epilog_lines),
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(run=handler, needs=required_dirs.split())
        return subparser

    batch = add_command(
        "batch",
        "run batch jobs in turn",
        _run_batch,
        "input output",
        [connector_parser],
        BATCH_JOBS,
    )
    batch.add_argument("jobs", nargs="+", choices=BATCH_JOBS, metavar="JOB")

    load = add_command(
        "load-day",
        "merge one day of arrivals into the daily traffic",
        _load_day,
        "input output",
        [connector_parser],
    )
    load.add_argument("day", type=date.fromisoformat)

    streaming_args = (
        _run_streams,
        "input output state",
        [connector_parser, _trigger_options()],
    )
    stream = add_command(
        "stream",
        "run streaming jobs; name those that feed others first",
        *streaming_args,
        STREAM_JOBS,
    )
    stream.add_argument("jobs", nargs="+", choices=STREAM_JOBS, metavar="JOB")
    add_command(
        "warehouse",
        "run the ten chained streams from raw inputs to statistics",
        *streaming_args,
    )

    capture = add_command(
        "capture",
        "publish any table's rows as additions and retractions",
        _run_capture,
        *streaming_args[1:],
    )
    capture.add_argument("table", help="name of the table in the database")
    capture.add_argument(
        "columns", help="columns to read, such as 'id bigint, price decimal(16, 2)'"
    )
    capture.add_argument(
        "--key", default="id", help="column without which a row is skipped"
    )
    capture.add_argument(
        "--snapshot",
        metavar="PATH",
        help="Parquet copy of the table as of --snapshot-time",
    )

    advance = add_command(
        "advance",
        "tell streams that event time has passed on idle inputs",
        _advance_consumers,
        "state",
        [],
    )
    advance.add_argument("jobs", nargs="+", choices=STREAM_JOBS, metavar="JOB")
    advance.add_argument(
        "--to-ms",
        type=int,
        required=True,
        help="the event time reached, in epoch milliseconds",
    )

    queries = discover_queries()
    query = add_command(
        "query",
        "print a named query, or store it under --output",
        _run_query,
        "input",
        [],
        queries,
    )
    query.add_argument("name", choices=queries, metavar="NAME")

    show = add_command(
        "show",
        "print the first rows of a topic or table",
        _show,
        "input output",
        [connector_parser],
    )
    show.add_argument(
        "name", choices=[*INPUTS, *OUTPUTS, *TOPIC_FAMILIES], metavar="NAME"
    )
    show.add_argument(
        "--follow", action="store_true", help="print new rows as they arrive instead"
    )
    return parser


def _general_options() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument(
        "--settings",
        metavar="FILE",
        help="TOML file with folders, locations and settings",
    )
    parser.add_argument("--master", help="Spark master, when not run by spark-submit")
    for name, help_text in _DIRECTORY_OPTIONS.items():
        parser.add_argument(f"--{name}", metavar="DIR", help=help_text)

    settings_group = parser.add_argument_group("settings")
    for field in fields(Settings):
        if field.type is bool:
            kwargs = {"action": argparse.BooleanOptionalAction}
        else:
            nargs = "*" if get_origin(field.type) is tuple else None
            kwargs = {
                "type": (get_args(field.type) or (field.type,))[0],
                "nargs": nargs,
                "metavar": "VALUE",
            }
        settings_group.add_argument(
            f"--{field.name.replace('_', '-')}", help=field.metadata["help"], **kwargs
        )
    return parser


def _connector_options() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument(
        "--location",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "PLACE"),
        help="where one data set lies: a path, kafka://brokers/topic or jdbc:url#table",
    )
    parser.add_argument(
        "--layered",
        action="store_true",
        help="read earlier layers, not typed input tables",
    )
    return parser


def _trigger_options() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    trigger_group = parser.add_mutually_exclusive_group()
    trigger_group.add_argument(
        "--trigger-ms",
        type=int,
        default=5 * SECOND_MS,
        help="keep running at this pace",
    )
    trigger_group.add_argument(
        "--catch-up", action="store_true", help="process the input so far, then stop"
    )
    trigger_group.add_argument(
        "--drain", action="store_true", help="catch up and close all windows for good"
    )
    return parser
