"""Command-line interface for full refreshes, individual pipeline steps and named jobs."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from chartmill.errors import ChartmillError, ConfigurationError
from chartmill.ingest import staging
from chartmill.ingest.transforming import transform_staging
from chartmill.jobs import JOBS
from chartmill.plans.cleanup import find_stale_versions
from chartmill.plans.database_load import control_totals, load_database
from chartmill.plans.publishing import publish_report, publish_validated
from chartmill.plans.refresh import refresh_detail, refresh_mart
from chartmill.rules import DETAIL, MART
from chartmill.session import build_session
from chartmill.sources.csv_files import read_csv
from chartmill.sources.extracts import Extracts
from chartmill.sources.jdbc import Database
from chartmill.sources.warehouse import Warehouse
from chartmill.streaming.runtime import TriggerConfig

log = logging.getLogger(__name__)

EXIT_OK = 0
EXIT_FAILED = 1
EXIT_NOT_PUBLISHED = 3

_MAX_DISPLAY_ROWS = 100
_JOB_OPTION_NAMES = ("as_of", "rules", "strict", "pace", "export_dir")


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("chartmill").setLevel(logging.INFO)
    args = _build_parser().parse_args(argv)
    try:
        return args.command(args)
    except ChartmillError as error:
        log.error("%s", error)
        return EXIT_FAILED


def _refresh_detail(args: argparse.Namespace) -> int:
    """Stage CSV extracts with inferred types, build the clinical tables, check keys and publish."""
    result = refresh_detail(
        dict(args.source),
        _warehouse(args),
        args.as_of or date.today(),
        rules=DETAIL.updated(args.rules or {}),
        typing=staging.InferredColumns(dict(args.column_type)),
        run_id=args.run_id,
    )
    result.summary().orderBy("table_name").show(_MAX_DISPLAY_ROWS, truncate=False)
    return EXIT_OK if result.key_check.passed else EXIT_NOT_PUBLISHED


def _refresh_mart(args: argparse.Namespace) -> int:
    """Stage CSV extracts as text, build the typed models and the patient mart, and publish."""
    result = refresh_mart(
        dict(args.source),
        _warehouse(args),
        args.as_of or date.today(),
        rules=MART.updated(args.rules or {}),
        strict=args.strict,
        run_id=args.run_id,
    )
    result.summary().orderBy("table_name").show(_MAX_DISPLAY_ROWS, truncate=False)
    return EXIT_OK


def _stage(args: argparse.Namespace) -> int:
    """Run the staging step only: load CSV extracts into staging tables."""
    typing = (
        staging.TextColumns()
        if args.text
        else staging.InferredColumns(dict(args.column_type))
    )
    warehouse = _warehouse(args)
    load_report = staging.stage_csv(dict(args.source), warehouse, typing)
    load_report.orderBy("table_name", "ordinal").show(_MAX_DISPLAY_ROWS, truncate=False)
    return EXIT_OK


def _stage_jdbc(args: argparse.Namespace) -> int:
    """Load CSV extracts into staging tables of a relational database, as text or typed."""
    spark = build_session()
    database = Database(args.url, args.properties)
    typing = staging.InferredColumns(dict(args.column_type)) if args.typed else None
    for source, location in staging.named_sources(dict(args.source)).items():
        source_df = read_csv(spark, location)
        load_report = staging.stage_in_database(
            spark, database, source, source_df, typing
        )
        load_report.show(_MAX_DISPLAY_ROWS, truncate=False)
    return EXIT_OK


def _load_jdbc(args: argparse.Namespace) -> int:
    """Load a directory's typed extracts and their patient mart into a relational database."""
    spark = build_session()
    database = Database(args.url, args.properties)
    tables = load_database(
        Extracts(spark, args.data_dir),
        database,
        typing=staging.InferredColumns(dict(args.column_type)),
        as_of=args.as_of or date.today(),
        rules=MART.updated(args.rules or {}),
    )
    control_totals(spark, database, tables).show(_MAX_DISPLAY_ROWS, truncate=False)
    return EXIT_OK


def _list_orphaned_dirs(args: argparse.Namespace) -> int:
    """List directories orphaned by replaced tables and incomplete writes, for a retention job."""
    for stale_version in find_stale_versions(_warehouse(args)):
        print(*stale_version, sep="\t")
    return EXIT_OK


def _clean(args: argparse.Namespace) -> int:
    """Run the transform step only: clean and deduplicate staging tables into transformed tables."""
    transform_staging(_warehouse(args)).show(_MAX_DISPLAY_ROWS, truncate=False)
    return EXIT_OK


def _publish(args: argparse.Namespace) -> int:
    """Run the publish step only: validate keys and publish the transformed tables."""
    warehouse = _warehouse(args)
    key_check = publish_validated(warehouse)
    publish_report(warehouse, key_check).show(_MAX_DISPLAY_ROWS, truncate=False)
    return EXIT_OK if key_check.passed else EXIT_NOT_PUBLISHED


def _list_jobs(args: argparse.Namespace) -> int:
    """List the jobs available to `run`."""
    for name, job in JOBS.items():
        print(f"{name:32}{inspect.getdoc(job).splitlines()[0].replace('``', '')}")
    return EXIT_OK


def _run(args: argparse.Namespace) -> int:
    """Run one job on a directory of source Parquet tables."""
    job = JOBS[args.job]
    job_params = inspect.signature(job).parameters
    options = {
        name: value
        for name, value in vars(args).items()
        if name in _JOB_OPTION_NAMES and value
    }
    if unsupported := options.keys() - job_params.keys():
        raise ConfigurationError(
            f"{args.job} does not take {', '.join(sorted(unsupported))}."
        )
    if "as_of" in job_params:
        options.setdefault("as_of", date.today())
    if "rules" in options:
        options["rules"] = job_params["rules"].default.updated(options["rules"])

    warehouse = _warehouse(args)
    if "warehouse" in job_params:
        options["warehouse"] = warehouse
    result = job(warehouse.spark, args.data_dir, **options)
    # Report jobs have no target table, so the table name defaults to the job name.
    table = args.save_as or (None if "warehouse" in job_params else args.job)
    if table:
        result = warehouse.replace(table, result)
    if args.show:
        result.show(args.show)
    return EXIT_OK


def _warehouse(args: argparse.Namespace) -> Warehouse:
    return Warehouse(build_session(), args.database, args.location)


def _parse_key_value(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return name, value


def _read_json_file(path: str) -> dict:
    try:
        return json.loads(Path(path).read_text(encoding="utf-8"))
    except (OSError, ValueError) as error:
        raise argparse.ArgumentTypeError(f"cannot read {path}: {error}") from error


def _build_parser() -> argparse.ArgumentParser:
    (
        target_args,
        source_args,
        type_args,
        measure_args,
        strict_args,
        jdbc_args,
        data_args,
    ) = (argparse.ArgumentParser(add_help=False) for _ in range(7))
    jdbc_args.add_argument("--url", required=True, help="JDBC URL")
    jdbc_args.add_argument(
        "--properties",
        type=_read_json_file,
        default={},
        help="JSON file of JDBC options",
    )
    data_args.add_argument(
        "--data-dir", required=True, help="folder with one <table>.parquet per table"
    )
    target_args.add_argument(
        "--database", required=True, help="catalog database to write to"
    )
    target_args.add_argument("--location", help="where the database keeps its files")
    source_args.add_argument(
        "--source",
        required=True,
        action="append",
        type=_parse_key_value,
        metavar="NAME=PATH",
        help="a headed CSV file or folder; repeat for each source",
    )
    type_args.add_argument(
        "--column-type",
        action="append",
        default=[],
        type=_parse_key_value,
        metavar="SOURCE.COLUMN=TYPE",
        help="use this SQL type instead of the inferred one",
    )
    measure_args.add_argument(
        "--as-of", type=date.fromisoformat, help="evaluation date (default: today)"
    )
    measure_args.add_argument(
        "--rules", type=_read_json_file, help="JSON file of code lists and weights"
    )
    strict_args.add_argument(
        "--strict", action="store_true", help="fail on unreadable values"
    )

    parser = argparse.ArgumentParser(prog="chartmill", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str,
        handler: Callable[[argparse.Namespace], int],
        *parents: argparse.ArgumentParser,
    ) -> argparse.ArgumentParser:
        help_text = handler.__doc__
        subparser = subparsers.add_parser(
            name, parents=parents, help=help_text, description=help_text
        )
        subparser.set_defaults(command=handler)
        return subparser

    for refresh_parser in (
        add_command(
            "refresh-detail",
            _refresh_detail,
            source_args,
            target_args,
            type_args,
            measure_args,
        ),
        add_command(
            "refresh-mart",
            _refresh_mart,
            source_args,
            target_args,
            measure_args,
            strict_args,
        ),
    ):
        refresh_parser.add_argument(
            "--run-id", help="name of the run; give it again to resume the run"
        )
    stage_parser = add_command("stage", _stage, source_args, target_args, type_args)
    stage_parser.add_argument(
        "--text", action="store_true", help="keep every column as text"
    )
    stage_jdbc_parser = add_command(
        "stage-jdbc", _stage_jdbc, source_args, jdbc_args, type_args
    )
    stage_jdbc_parser.add_argument(
        "--typed", action="store_true", help="infer the columns' types"
    )
    add_command("load-jdbc", _load_jdbc, data_args, jdbc_args, type_args, measure_args)
    add_command("leftovers", _list_orphaned_dirs, target_args)
    add_command("clean", _clean, target_args)
    add_command("publish", _publish, target_args)
    add_command("jobs", _list_jobs)
    run_parser = add_command(
        "run", _run, data_args, target_args, measure_args, strict_args
    )
    run_parser.add_argument("job", choices=JOBS, metavar="JOB")
    run_parser.add_argument(
        "--save-as", metavar="TABLE", help="store the job's result under this name"
    )
    run_parser.add_argument(
        "--show", type=int, metavar="ROWS", help="print so many rows of the result"
    )
    run_parser.add_argument("--export-dir", help="folder for jobs that export files")
    run_parser.add_argument(
        "--every",
        dest="pace",
        type=lambda interval: TriggerConfig(interval=interval),
        metavar="INTERVAL",
        help="keep a stream running, with a batch every '5 minutes', say",
    )
    return parser
