"""CLI for listing and running named jobs, and for running and maintaining a deployment's pipeline."""

import argparse
import inspect
import logging
import tomllib
from collections.abc import Callable, Sequence
from pathlib import Path
from typing import Any

from pyspark.sql import functions as F

from trendloom.deployment import Deployment, DeploymentError, parse_settings
from trendloom.models.context_keywords import ModelError
from trendloom.operators.messages import Field
from trendloom.plans.bronze import Bronze
from trendloom.plans.pipeline import STAGES
from trendloom.plans.reports import layers_as_inputs, publish_reports
from trendloom.registry import Job, all_jobs
from trendloom.session import build_session
from trendloom.sources.inputs import MissingInputError, inputs_from, read_stop_words
from trendloom.sources.scratch import scratch_scope
from trendloom.sources.warehouse import TableKindError


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    parser = _build_parser()
    command = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        command.handle(command)
    except (
        DeploymentError,
        MissingInputError,
        ModelError,
        TableKindError,
        tomllib.TOMLDecodeError,
    ) as error:
        parser.error(str(error))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="trendloom", description="Trend analytics over video statistics, on Spark."
    )
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser(
        "list", help="list the named jobs and their settings"
    ).set_defaults(handle=_list_jobs)

    run = subparsers.add_parser("run", help="run a named job")
    run.add_argument("job", choices=all_jobs(), metavar="JOB")
    run.add_argument(
        "--data",
        help="the folder of the input tables; by default a report reads the deployment's layers",
    )
    run.add_argument(
        "--deployment",
        type=Path,
        help="keep tables and checkpoints in this deployment's warehouse",
    )
    run.add_argument(
        "--output",
        help="write the result to this new Parquet folder instead of showing its first rows",
    )
    run.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a setting of the job, in TOML",
    )
    run.set_defaults(handle=_run_job)

    def add_command(
        name: str, handler: Callable[[argparse.Namespace], None], summary: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary)
        subparser.add_argument("deployment", type=Path, help="a deployment file")
        subparser.set_defaults(handle=handler)
        return subparser

    pipeline = add_command(
        "pipeline", _run_pipeline, "take the topic's new messages through all layers"
    )
    pipeline.add_argument("--stop-after", choices=STAGES, default=STAGES[-1])
    widen = add_command(
        "widen",
        _widen_bronze,
        "add fields to bronze, and fill them in for the rows already landed",
    )
    widen.add_argument(
        "fields",
        nargs="+",
        type=_field,
        metavar="NAME:TYPE:PATH",
        help="as in site:string:poller.site",
    )
    add_command(
        "recover",
        _recover_late,
        "rebuild silver from bronze; the next run takes the late videos to gold",
    )
    add_command(
        "reports", _publish_reports, "replace the trending, channel and keyword reports"
    )
    add_command(
        "superseded",
        _list_superseded,
        "list the warehouse's folders that may be cleared away",
    )
    return parser


def _field(text: str) -> Field:
    return Field(*text.split(":", 2))


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in all_jobs().items():
        settings = f" [{', '.join(_setting_names(job))}]" if _setting_names(job) else ""
        print(f"{name}{settings}\n    {inspect.getdoc(job).splitlines()[0]}")


def _run_job(command: argparse.Namespace) -> None:
    job = all_jobs()[command.job]
    settings = parse_settings(tomllib.loads("\n".join(command.set)))
    if unknown := sorted(set(settings) - set(_setting_names(job))):
        raise DeploymentError(f"{command.job} has no setting {', '.join(unknown)}.")

    if not (command.data or command.deployment):
        raise DeploymentError(
            "Name the input tables with --data, or a pipeline's layers with --deployment."
        )

    spark = build_session()
    data_dir = command.data
    layers = {}
    if command.deployment:
        deployment = Deployment.load(spark, command.deployment)
        settings = (
            _resolve_job_settings(job, deployment, must_apply=bool(command.data))
            | settings
        )
        if not command.data:
            data_dir = deployment.vocabulary_dir or deployment.warehouse.root
            layers = layers_as_inputs(deployment.warehouse)
    with scratch_scope(), inputs_from(layers):
        result = job(spark, data_dir, **settings)
        if command.output:
            result.write.parquet(command.output)
        else:
            result.show(truncate=40)
        for stream in spark.streams.active:
            stream.awaitTermination()


def _resolve_job_settings(
    job: Job, deployment: Deployment, must_apply: bool
) -> dict[str, Any]:
    available = {"warehouse": deployment.warehouse, "topic": deployment.topic}
    applicable = {
        name: value
        for name, value in available.items()
        if value and name in _setting_names(job)
    }
    if must_apply and not applicable:
        raise DeploymentError(
            f"{job.__name__} keeps no tables. Leave out --data to run it on the deployment's layers."
        )
    return applicable


def _run_pipeline(command: argparse.Namespace) -> None:
    with scratch_scope():
        pipeline = Deployment.load(build_session(), command.deployment).pipeline()
        pipeline.run(command.stop_after)
        if command.stop_after == STAGES[-1]:
            pipeline.totals().show()


def _widen_bronze(command: argparse.Namespace) -> None:
    with scratch_scope():
        pipeline = Deployment.load(build_session(), command.deployment).pipeline()
        bronze = Bronze(pipeline.warehouse)
        bronze.add_fields(command.fields)
        bronze.fill_added_fields(pipeline.topic.read())


def _recover_late(command: argparse.Namespace) -> None:
    with scratch_scope():
        changes = (
            Deployment.load(build_session(), command.deployment)
            .pipeline()
            .recover_late()
        )
        changes.groupBy("generation", "change").count().orderBy(
            F.desc("generation"), "change"
        ).show()


def _publish_reports(command: argparse.Namespace) -> None:
    spark = build_session()
    deployment = Deployment.load(spark, command.deployment)
    if not deployment.vocabulary_dir:
        raise DeploymentError(
            "The reports need the stop words of a [vocabulary] section."
        )
    publish_reports(
        deployment.warehouse,
        read_stop_words(spark, deployment.vocabulary_dir),
        deployment.settings,
    )


def _list_superseded(command: argparse.Namespace) -> None:
    for folder in Deployment.load(
        build_session(), command.deployment
    ).warehouse.superseded():
        print(folder)


def _setting_names(job: Job) -> list[str]:
    return inspect.getfullargspec(job).kwonlyargs
