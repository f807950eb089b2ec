"""Command-line interface. See ``python -m tallyhouse --help``."""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import catalog
from tallyhouse.landing.ingest import DeliveryError
from tallyhouse.plans.warehouse import Warehouse, profile_loaded_tables
from tallyhouse.quality.rules import QualityError
from tallyhouse.schemas import MANIFEST
from tallyhouse.session import start_session
from tallyhouse.sources.versions import VersionedFolder


def _read_json(path: str) -> dict:
    try:
        return json.loads(Path(path).read_text(encoding="utf-8"))
    except (OSError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tallyhouse", description="A marketplace warehouse on Spark."
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("jobs", help="list the jobs that 'run' accepts")

    ingest = commands.add_parser(
        "ingest", help="replace the raw tables with a landed delivery"
    )
    refresh = commands.add_parser(
        "refresh", help="ingest a delivery, store the marts and evaluate all rules"
    )
    rebuild = commands.add_parser(
        "rebuild", help="store the marts of the latest load and evaluate all rules"
    )
    for command in (ingest, refresh):
        command.add_argument("landing_dir", help="the folder with the nine CSV inputs")
        command.add_argument(
            "--manifest",
            type=_read_json,
            default=MANIFEST,
            help="a JSON file of file name to table",
        )
    for command in (ingest, refresh, rebuild):
        command.add_argument("warehouse", help="the warehouse folder")
        command.add_argument(
            "--database",
            help="also register the tables as views in this catalog database",
        )
    ingest.add_argument(
        "--profile",
        action="store_true",
        help="show the value counts of every loaded column",
    )
    for command in (refresh, rebuild):
        command.add_argument(
            "--strict", action="store_true", help="exit with status 1 if a rule fails"
        )

    superseded = commands.add_parser(
        "superseded", help="list the old versions that a retention policy may expire"
    )
    superseded.add_argument("folder", help="a warehouse or a stored table")

    run = commands.add_parser("run", help="run one job and show or store its result")
    run.add_argument("job", choices=catalog.get_jobs(), metavar="job")
    run.add_argument(
        "data", help="a warehouse folder, or a folder of raw_<table>.parquet"
    )
    run.add_argument(
        "settings", nargs="*", metavar="name=value", help="further arguments of the job"
    )
    run.add_argument("--output", help="write the result as Parquet to this new folder")
    return parser


def _get_job_summary(job: Callable[..., DataFrame]) -> str:
    return inspect.getdoc(job).splitlines()[0].replace("``", "")


def _parse_job_arguments(
    job: Callable[..., DataFrame], settings: Sequence[str]
) -> dict[str, object]:
    """Parse ``name=value`` pairs, converting each value to the type of the job parameter's default."""
    defaults = {
        name: parameter.default
        for name, parameter in list(inspect.signature(job).parameters.items())[2:]
    }
    job_kwargs = {}
    for name, _, raw_value in (setting.partition("=") for setting in settings):
        if name not in defaults:
            raise ValueError(
                f"{job.__name__} has no setting {name!r}; it takes: {', '.join(defaults) or 'none'}"
            )
        if isinstance(defaults[name], bool):
            if raw_value not in ("true", "false"):
                raise ValueError(f"{name} must be true or false")
            job_kwargs[name] = raw_value == "true"
        else:
            job_kwargs[name] = (
                int(raw_value) if isinstance(defaults[name], int) else raw_value
            )
    return job_kwargs


def _resolve_data_dir(spark: SparkSession, path: str) -> str:
    warehouse = Warehouse(spark, path)
    return warehouse.data_dir() if warehouse.folder.history() else path


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 1 for a rejected delivery or, with ``--strict``, a failed rule."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "jobs":
        print(
            "\n".join(
                f"{name:38}{_get_job_summary(job)}"
                for name, job in catalog.get_jobs().items()
            )
        )
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    try:
        if args.command == "run":
            _handle_run(parser, args)
        elif args.command == "superseded":
            for version in VersionedFolder(start_session(), args.folder).superseded():
                print(version.path)
        else:
            _handle_load(args)
    except (DeliveryError, QualityError) as error:
        print(error, file=sys.stderr)
        return 1
    return 0


def _handle_load(args: argparse.Namespace) -> None:
    warehouse = Warehouse(
        start_session(), args.warehouse, getattr(args, "manifest", MANIFEST)
    )
    build = None
    if args.command == "ingest":
        load_results = warehouse.ingest(args.landing_dir)
        if args.profile:
            profile_loaded_tables(warehouse.models(), load_results).show(
                100, truncate=False
            )
    else:
        build = (
            warehouse.rebuild()
            if args.command == "rebuild"
            else warehouse.refresh(args.landing_dir)
        )
        build.relations.show(100, truncate=False)
    if args.database:
        warehouse.register(args.database)
    if build and args.strict:
        build.verdict.raise_if_failed()


def _handle_run(parser: argparse.ArgumentParser, args: argparse.Namespace) -> None:
    job = catalog.get_jobs()[args.job]
    try:
        job_kwargs = _parse_job_arguments(job, args.settings)
    except ValueError as error:
        parser.error(str(error))
    spark = start_session()
    result = job(spark, _resolve_data_dir(spark, args.data), **job_kwargs)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(100, truncate=60)
