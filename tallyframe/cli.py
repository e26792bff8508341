"""The command line: list the queries and jobs, run a query over tables, or run a job over files."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from tallyframe.jobs import day_files, flight_files, history_files, messages
from tallyframe.jobs.loading import LoadedFiles
from tallyframe.plans.catalog import QUERIES
from tallyframe.session import build_session
from tallyframe.streaming import jobs as streams

JOBS: dict[str, Callable] = {
    job.__name__: job
    for job in (
        flight_files.report_flights,
        flight_files.load_flights,
        flight_files.infer_flight_schema,
        flight_files.build_flight_table,
        day_files.prepare_days,
        day_files.load_days,
        day_files.validate_days,
        day_files.infer_day_schemas,
        day_files.find_type_drift,
        day_files.build_day_table,
        history_files.report_history,
        history_files.load_history,
        history_files.build_history_table,
        messages.load_messages,
        streams.append_lines,
        streams.append_distinct_lines,
        streams.upsert_daily_totals,
        streams.upsert_customer_days,
    )
}
_COMMANDS = {"query": QUERIES, "job": JOBS}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and preview or save each result table."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        _print_catalog()
        return

    function = _COMMANDS[args.command][args.name]
    options = {name: _parse_option_value(text) for name, text in args.option}
    if args.output:
        options["output"] = args.output
    if unknown := options.keys() - _get_option_names(function):
        parser.error(
            f"{args.name} takes {_get_option_names(function)}, not {sorted(unknown)}"
        )

    logging.basicConfig(format="%(message)s")
    logging.getLogger("tallyframe").setLevel(logging.INFO)
    spark = build_session(f"tallyframe {args.name}", args.master, dict(args.conf))
    for name, df in _as_named_tables(function(spark, args.location, **options)).items():
        if args.save:
            df.write.parquet(f"{args.save}/{name}")
            print(f"saved {args.save}/{name}")
        else:
            print(name)
            df.show(args.rows, truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("tallyframe", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="describe all queries and jobs")
    location_help = {
        "query": "the folder of the Parquet tables",
        "job": "the place where files land",
    }
    key_value_kwargs = {
        "type": _pair,
        "action": "append",
        "default": [],
        "metavar": "KEY=VALUE",
    }
    for command, functions in _COMMANDS.items():
        subparser = subparsers.add_parser(
            command, help=f"run a {command} on {location_help[command]}"
        )
        subparser.add_argument("name", choices=functions, metavar="NAME")
        subparser.add_argument("location", help=location_help[command])
        subparser.add_argument(
            "--output", help="the folder that keeps its tables from run to run"
        )
        subparser.add_argument(
            "--option", help="one of its options, as JSON or text", **key_value_kwargs
        )
        subparser.add_argument(
            "--save", help="write the result as Parquet into this new folder"
        )
        subparser.add_argument(
            "--rows", type=int, default=20, help="how many rows to show"
        )
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit sets it"
        )
        subparser.add_argument("--conf", help="a Spark setting", **key_value_kwargs)
    return parser


def _pair(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, not {text!r}")
    return key, value


def _parse_option_value(text: str) -> object:
    try:
        return json.loads(text)
    except json.JSONDecodeError:
        return text


def _get_option_names(function: Callable) -> list[str]:
    """Return the parameter names that follow the Spark session and the input location."""
    return list(inspect.signature(function).parameters)[2:]


def _as_named_tables(
    result: DataFrame | LoadedFiles | Mapping[str, DataFrame],
) -> Mapping[str, DataFrame]:
    if isinstance(result, LoadedFiles):
        return {"ledger": result.ledger(), "quarantine": result.quarantine()}
    return {"result": result} if isinstance(result, DataFrame) else result


def _print_catalog() -> None:
    for command, functions in _COMMANDS.items():
        for name, function in functions.items():
            options = "".join(f" [{option}]" for option in _get_option_names(function))
            print(
                f"{command} {name}{options}\n    {inspect.getdoc(function).splitlines()[0]}"
            )
