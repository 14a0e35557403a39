"""Airline punctuality analytics on Spark."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from offblock.folders import write_parquet
from offblock.operators.cleaning import DEFAULT_AIRPORT
from offblock.plans.catalog import JOBS, TOPICS, Job, get_topic_jobs
from offblock.schemas import TABLE_SCHEMAS
from offblock.sources.tables import create_scenarios_df
from offblock.sources.text import scan_lines
from offblock.study import score_study_scenarios, run_study


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (the command-line arguments by default) and run the selected subcommand."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("offblock").setLevel(logging.INFO)
    try:
        args.command(args)
    except argparse.ArgumentTypeError as error:
        parser.error(str(error))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="offblock", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable[[argparse.Namespace], None]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser

    add_command("list", _list_jobs)

    run_parser = add_command("run", _run_job)
    run_parser.add_argument(
        "job", choices=JOBS, metavar="JOB", help="a name from the list"
    )
    run_parser.add_argument("input", help="the folder that holds the job's input")
    run_parser.add_argument(
        "--output", help="a new folder in which to store the result as Parquet"
    )
    run_parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="an option of the job; numbers and lists are written as JSON",
    )

    study_parser = add_command("study", _run_study)
    study_parser.add_argument(
        "--flights", required=True, help="flight files, plain or compressed"
    )
    study_parser.add_argument("--airports", required=True, help="the CSV airport file")
    study_parser.add_argument("--scenarios", help="what-if questions as Parquet")
    study_parser.add_argument(
        "--airport", default=DEFAULT_AIRPORT, help="the airport to model"
    )
    study_parser.add_argument(
        "--output", required=True, help="the folder for the results"
    )

    ask_parser = add_command("ask", _predict_flight)
    ask_parser.add_argument("study", help="the output folder of a finished study")
    ask_parser.add_argument("origin", help="the airport that the study modelled")
    ask_parser.add_argument("dest", help="the destination's code")
    ask_parser.add_argument("--month", type=int, required=True)
    ask_parser.add_argument(
        "--weekday", type=int, required=True, help="1 for Monday to 7 for Sunday"
    )
    ask_parser.add_argument(
        "--hour", type=int, required=True, help="the scheduled hour of departure"
    )
    return parser


def _list_jobs(args: argparse.Namespace) -> None:
    """List all jobs and their options."""
    for topic in TOPICS:
        print(topic.__doc__.splitlines()[0])
        for name, job in get_topic_jobs(topic).items():
            print(f"  {name}", *(f"[{option}]" for option in _get_job_options(job)))
            print(f"      {job.__doc__.splitlines()[0]}")
        print()


def _run_job(args: argparse.Namespace) -> None:
    """Run a job and show the first rows of its result."""
    job = JOBS[args.job]
    options = dict(_parse_option(job, setting) for setting in args.set)
    result_df = job(_get_spark_session(), args.input, **options)
    (write_parquet(result_df, args.output) if args.output else result_df).show(
        truncate=40
    )


def _run_study(args: argparse.Namespace) -> None:
    """Run the full study on raw text files, or resume an interrupted run."""
    spark = _get_spark_session()
    if args.scenarios:
        scenarios = spark.read.schema(TABLE_SCHEMAS["scenarios"]).parquet(
            args.scenarios
        )
    else:
        scenarios = create_scenarios_df(spark, [])
    flights = scan_lines(spark, args.flights)
    airports = scan_lines(spark, args.airports)
    run_study(flights, airports, scenarios, args.output, args.airport).show(
        truncate=False
    )


def _predict_flight(args: argparse.Namespace) -> None:
    """Predict whether a flight will depart late using a study's model."""
    scenario = (args.origin, args.dest, args.month, args.weekday, args.hour)
    result = score_study_scenarios(
        args.study, create_scenarios_df(_get_spark_session(), [scenario])
    ).first()
    if result is None:
        raise SystemExit(
            f"The study's model knows no route from {args.origin} to {args.dest}"
        )
    print(
        f"{args.origin} to {args.dest}, {result.distance} miles: "
        f"expect to leave {'late' if result.prediction else 'on time'} "
        f"(chance of delay {result.probability:.0%}, model accuracy {result.model_accuracy:.2%})"
    )


def _get_spark_session() -> SparkSession:
    return SparkSession.builder.appName("offblock").getOrCreate()


def _get_job_options(job: Job) -> dict[str, inspect.Parameter]:
    """Return the job's parameters, excluding the session and the input directory."""
    return dict(list(inspect.signature(job).parameters.items())[2:])


def _parse_option(job: Job, setting: str) -> tuple[str, object]:
    name, _, value = setting.partition("=")
    options = _get_job_options(job)
    if name not in options:
        raise argparse.ArgumentTypeError(
            f"no option {name!r}; the job has {list(options)}"
        )
    if options[name].annotation in (str, str | None):
        return name, value
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        raise argparse.ArgumentTypeError(
            f"{name} must be written as JSON, not {value!r}"
        ) from None
