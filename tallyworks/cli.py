"""Run a job: ``python -m tallyworks COMMAND PATH... [--option VALUE]``.

Each command's arguments and help text come from its job's signature and docstring. The exit code is
0 on success, 1 if the job fails and 2 for invalid arguments.
"""

import argparse
import dataclasses
import inspect
import sys
from collections.abc import Callable, Sequence
from typing import Any

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from tallyworks.jobs import ingest, recommender, records, temperature, text
from tallyworks.plans.catalog import describe_queries, run_query
from tallyworks.session import session_builder
from tallyworks.streaming import counts, models, ratings, readings

Job = Callable[..., DataFrame]

JOBS: tuple[Job, ...] = (
    text.word_count,
    text.keyword_count,
    text.initial_letters,
    text.text_statistics,
    text.word_index,
    text.search_index,
    text.next_word,
    records.state_count,
    records.top_state,
    records.state_index,
    records.address_table,
    temperature.monthly_temperature,
    temperature.capital_max_last_listed,
    temperature.capital_max_all_listed,
    temperature.temperature_report,
    temperature.capital_report,
    temperature.capital_sentences,
    temperature.export_region,
    ingest.ingest_readings,
    ingest.ingest_capitals,
    ingest.ingest_ratings,
    ingest.ingest_lines,
    ingest.load_csv,
    ingest.audit_readings,
    ingest.audit_rating_feed,
    ingest.upsert_readings,
    recommender.evaluate_recommender,
    recommender.train_model,
    recommender.fold_in,
    recommender.score_requests,
    recommender.measure_error,
    recommender.recommend_items,
    counts.stream_word_count,
    counts.stream_state_leaders,
    readings.refresh_monthly_summary,
    readings.stream_ingest_readings,
    readings.stream_dedup_readings,
    readings.stream_monthly_temperature,
    readings.stream_capital_max,
    ratings.stream_rating_upsert,
    ratings.stream_rating_sessions,
    ratings.stream_trending_items,
    models.stream_score_requests,
    models.stream_model_refresh,
    run_query,
)


def _parameters(job: Job) -> list[inspect.Parameter]:
    """Return a job's parameters, excluding the leading SparkSession."""
    return list(inspect.signature(job).parameters.values())[1:]


def _add_cli_option(parser: argparse.ArgumentParser, name: str, default: Any) -> None:
    """Add an option, inferring its type from the default. A dataclass adds one option per field."""
    flag = f"--{name.replace('_', '-')}"
    help_text = "default: %(default)s"
    if dataclasses.is_dataclass(default):
        for field, value in dataclasses.asdict(default).items():
            _add_cli_option(parser, field, value)
    elif isinstance(default, bool):
        parser.add_argument(
            flag, action=argparse.BooleanOptionalAction, default=default
        )
    elif isinstance(default, tuple):
        parser.add_argument(flag, nargs="+", default=default, help=help_text)
    else:
        parser.add_argument(flag, type=type(default), default=default, help=help_text)


def _get_argument_value(parameter: inspect.Parameter, args: argparse.Namespace) -> Any:
    if dataclasses.is_dataclass(parameter.default):
        fields = dataclasses.asdict(parameter.default)
        return dataclasses.replace(
            parameter.default, **{f: getattr(args, f) for f in fields}
        )
    return getattr(args, parameter.name)


def build_parser(
    jobs: Sequence[Job] = JOBS, prog: str = "tallyworks"
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog=prog, description="Run one of the Spark jobs."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for job in jobs:
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"),
            help=description.split("\n")[0],
            description=description,
            epilog=f"queries:\n{describe_queries()}" if job is run_query else None,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(job=job)
        for parameter in _parameters(job):
            if parameter.default is parameter.empty:
                subparser.add_argument(parameter.name)
            else:
                _add_cli_option(subparser, parameter.name, parameter.default)
        subparser.add_argument(
            "--show",
            type=int,
            default=0,
            metavar="N",
            help="print the first N rows of the result",
        )
    return parser


def main(
    argv: Sequence[str] | None = None,
    spark: SparkSession | None = None,
    parser: argparse.ArgumentParser | None = None,
) -> int:
    """Run the command in ``argv`` and return the exit code."""
    args = (parser or build_parser()).parse_args(argv)
    job_kwargs = {
        param.name: _get_argument_value(param, args) for param in _parameters(args.job)
    }
    session = spark or session_builder(f"tallyworks {args.job.__name__}").getOrCreate()
    try:
        result = args.job(session, **job_kwargs)
        if args.show:
            result.show(args.show, truncate=False)
    except (OSError, ValueError, PySparkException, Py4JError) as error:
        print(f"tallyworks: {error}", file=sys.stderr)
        return 1
    finally:
        if spark is None:
            session.stop()
    return 0
