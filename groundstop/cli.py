"""Command-line interface. Each command maps to a job function and derives its options from the signature."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from enum import StrEnum
from typing import get_args, get_origin

from groundstop.errors import GroundstopError
from groundstop.jobs import checks, datasets, forecasts, maintain, prepare, training
from groundstop.queries import catalog
from groundstop.session import SHUFFLE_PARTITIONS, build_session
from groundstop.sources.files import Written, write_parquet
from groundstop.storage import require_new_output
from groundstop.streaming import ingest, matches, models, summaries

COMMANDS = {
    "ingest-reports": prepare.ingest_reports,
    "clean-weather": prepare.clean_weather,
    "split-weather": prepare.split_weather,
    "merge-destinations": prepare.merge_destinations,
    "merge-downloads": prepare.merge_downloads,
    "export-pairs": prepare.export_pairs,
    "import-pairs": prepare.import_pairs,
    "audit-reports": checks.audit_reports,
    "quarantine-feed": checks.quarantine_feed,
    "validate-departures": checks.validate_departures,
    "validate-weather": checks.validate_weather,
    "dedupe-departures": maintain.dedupe_departures,
    "upsert-departures": maintain.upsert_departures,
    "upsert-weather": maintain.upsert_weather,
    "list-stations": maintain.list_stations,
    "build-dataset": datasets.build_dataset,
    "build-from-downloads": datasets.build_from_downloads,
    "backfill-dataset": datasets.backfill_dataset,
    "refresh-dataset": datasets.refresh_dataset,
    "explore": training.explore,
    "preview": training.preview,
    "train": training.train,
    "cross-validate": training.cross_validate,
    "sweep": training.sweep,
    "fit": training.fit,
    "fit-airports": training.fit_airports,
    "match-and-fit": training.match_and_fit,
    "promote": training.promote,
    "train-nonlinear": training.train_nonlinear,
    "score-examples": forecasts.score_examples,
    "score-nonlinear": forecasts.score_nonlinear,
    "score-departures": forecasts.score_departures,
    "train-tabular": forecasts.train_tabular,
    "train-merged": forecasts.train_merged,
    "fit-merged": forecasts.fit_merged,
    "forecast-merged": forecasts.forecast_merged,
    "forecast-downloads": forecasts.forecast_downloads,
    "forecast-aircraft": forecasts.forecast_aircraft,
    "forecast-flights": forecasts.forecast_flights,
    "stream-reports": ingest.ingest_reports,
    "stream-weather": ingest.upsert_weather,
    "stream-matches": matches.match_nearest,
    "stream-dataset": matches.match_downloads,
    "stream-alerts": matches.raise_alerts,
    "stream-hours": summaries.hourly_delays,
    "stream-storms": summaries.storm_sessions,
    "stream-error": models.monitor_error,
    "stream-refit": models.refit,
    "query": catalog.run_query,
}


def _get_help_text(function: Callable) -> str:
    return inspect.getdoc(function).replace("``", "")


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    """Return a job's parameters, excluding the leading Spark session."""
    return list(inspect.signature(job).parameters.values())[1:]


def _add_parameter(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    if parameter.default is parameter.empty:
        parser.add_argument(parameter.name)
        return
    arg_type, *_ = get_args(parameter.annotation) or [parameter.annotation]
    options = (
        {"action": argparse.BooleanOptionalAction}
        if arg_type is bool
        else {"type": arg_type}
    )
    if issubclass(arg_type, StrEnum):
        options["choices"] = list(arg_type)
    if get_origin(parameter.annotation) is Sequence:
        options["nargs"] = "+"
    flag = "--" + parameter.name.replace("_", "-")
    parser.add_argument(
        flag, default=parameter.default, help="default: %(default)s", **options
    )


def build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    group = common_parser.add_argument_group("options of every command")
    group.add_argument(
        "--master", help="Spark master, unless spark-submit or the cluster sets it"
    )
    group.add_argument("--partitions", type=int, help="number of shuffle partitions")
    group.add_argument(
        "--show", type=int, default=20, help="rows of the result to print (default: 20)"
    )
    group.add_argument(
        "--save", metavar="PATH", help="also write the whole result to PATH as Parquet"
    )

    parser = argparse.ArgumentParser(
        "groundstop", description="Match departures with weather and model the delay."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in COMMANDS.items():
        subparser = subparsers.add_parser(
            name,
            parents=[common_parser],
            help=_get_help_text(job).splitlines()[0],
            description=_get_help_text(job),
        )
        for parameter in _get_job_parameters(job):
            _add_parameter(subparser, parameter)
    subparsers.add_parser("queries", help="List the queries.")
    return parser


def _run_job(args: argparse.Namespace) -> None:
    spark_conf = {SHUFFLE_PARTITIONS: str(args.partitions)} if args.partitions else {}
    spark = build_session(args.master, spark_conf)
    if args.save:
        require_new_output(spark, args.save)
    job = COMMANDS[args.command]
    result = job(
        spark,
        **{
            parameter.name: getattr(args, parameter.name)
            for parameter in _get_job_parameters(job)
        },
    )
    result_df = result.rows if isinstance(result, Written) else result
    if args.save:
        result_df = write_parquet(result_df, args.save).rows
    if args.show:
        result_df.show(args.show, truncate=False)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 0 on success, or 1 on a user-fixable error."""
    args = build_parser().parse_args(argv)
    if args.command == "queries":
        for name, query in catalog.all_queries().items():
            print(f"{name}: {_get_help_text(query)}")
        return 0
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("groundstop").setLevel(logging.INFO)
    try:
        _run_job(args)
    except GroundstopError as error:
        print(f"groundstop: {error}", file=sys.stderr)
        return 1
    return 0
