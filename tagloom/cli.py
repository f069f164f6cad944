"""CLI entry point: ``python -m tagloom JOB --input DIR --output DIR [--set NAME=VALUE ...]``."""

import argparse
import inspect
import json
import logging
import pkgutil
import typing
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tagloom.plans import (
    commands,
    crawling,
    documents,
    media_files,
    network_training,
    saved_indexes,
    saved_models,
    scoring,
    searching,
    service_calls,
    similarity,
    spoken_commands,
    training,
    training_sets,
    url_training,
)
from tagloom.session import build_session
from tagloom.sources import storage, stored
from tagloom.streaming import jobs as streaming_jobs

_JOB_MODULES = (
    searching,
    training_sets,
    crawling,
    service_calls,
    media_files,
    scoring,
    training,
    url_training,
    network_training,
    similarity,
    saved_indexes,
    documents,
    commands,
    spoken_commands,
    saved_models,
    streaming_jobs,
)

# Every public function defined in these modules is registered as a job.
JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in _JOB_MODULES
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}


def _parse_value(raw_value: str, annotation) -> object:
    if typing.get_origin(annotation) is Callable:
        return pkgutil.resolve_name(raw_value)
    if annotation in (str, str | None):
        return raw_value
    if annotation in (datetime, datetime | None):
        timestamp = datetime.fromisoformat(raw_value)
        return timestamp.replace(tzinfo=timestamp.tzinfo or UTC)
    value = json.loads(raw_value)
    return annotation(**value) if hasattr(annotation, "__dataclass_fields__") else value


def parse_options(
    job: Callable[..., DataFrame], settings: Sequence[str]
) -> dict[str, object]:
    """Parse ``NAME=VALUE`` strings into a job's keyword arguments, using its type annotations."""
    keyword_params = {
        name: parameter
        for name, parameter in inspect.signature(job).parameters.items()
        if parameter.kind is parameter.KEYWORD_ONLY
    }
    options = {}
    for name, _, raw_value in (setting.partition("=") for setting in settings):
        if name not in keyword_params:
            raise ValueError(
                f"{job.__name__} has no option {name!r}; it has {sorted(keyword_params)}"
            )
        options[name] = _parse_value(raw_value, keyword_params[name].annotation)
    for name, parameter in keyword_params.items():
        if parameter.default is parameter.empty and name not in options:
            raise ValueError(f"{job.__name__} needs --set {name}=...")
    return options


def run_job(
    spark: SparkSession, name: str, input_dir: str, output_dir: str, **options
) -> DataFrame:
    """Run a job. If it takes no ``output_dir``, publish its result under the job name."""
    job = JOBS[name]
    if "output_dir" in inspect.signature(job).parameters:
        return job(spark, input_dir, output_dir, **options)
    return stored.publish(job(spark, input_dir, **options), f"{output_dir}/{name}")


def _build_parser() -> argparse.ArgumentParser:
    summaries = (
        f"  {name}\n      {job.__doc__.splitlines()[0]}" for name, job in JOBS.items()
    )
    parser = argparse.ArgumentParser(
        prog="tagloom",
        epilog="jobs:\n" + "\n".join(summaries),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=JOBS, metavar="JOB")
    parser.add_argument("--input", required=True, help="folder of the input tables")
    parser.add_argument("--output", required=True, help="folder for the job's tables")
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a job option: text, an ISO time, module:function or JSON, as its type requires",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    try:
        options = parse_options(JOBS[args.job], args.set)
    except ValueError as exc:
        parser.error(str(exc))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tagloom").setLevel(logging.INFO)
    with build_session(args.master) as spark:
        try:
            result = run_job(spark, args.job, args.input, args.output, **options)
            print(f"{args.job}: {result.count()} rows; tables are in {args.output}")
        finally:
            storage.clear_scratch(spark)
