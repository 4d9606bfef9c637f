"""The command line. Any failed gate, check or stage ends it with a non-zero exit code."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from coverlake.errors import LakeError
from coverlake.models import queries as models
from coverlake.networks import queries as networks
from coverlake.plans import archive, bronze, comparison, erasure, marts, run
from coverlake.plans import queries as plans
from coverlake.plans.run_log import log
from coverlake.plans.validate import validate_lake
from coverlake.quality import queries as quality
from coverlake.reports import queries as reports
from coverlake.schema import LAST_YEAR
from coverlake.session import build_session
from coverlake.sources.lake import Lake


def get_export_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return every query that takes a session and an export directory, keyed by name."""
    return {
        name: function
        for module in (plans, quality, reports, networks, models)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and "export_dir" in inspect.signature(function).parameters
    }


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        options.command(SparkSession.getActiveSession() or build_session(), options)
    except LakeError as error:
        log.error("%s", error)
        return 1
    return 0


def _run(spark: SparkSession, options: argparse.Namespace) -> None:
    lake = _lake(spark, options)
    gates = _build_quality_gates(options)
    files = _get_file_names(options)
    run.run_lake(
        options.input_dir, lake, gates, options.stages, files, options.last_year
    )


def _apply(spark: SparkSession, options: argparse.Namespace) -> None:
    lake = _lake(spark, options)
    gates = _build_quality_gates(options)
    files = _get_file_names(options)
    incoming_export = bronze.read_csv_export(spark, options.input_dir, files)
    run.apply_export(incoming_export, lake, gates, files, options.last_year)


def _rebuild(spark: SparkSession, options: argparse.Namespace) -> None:
    target_lake = Lake(spark, options.output_dir or options.lake_dir, options.run_id)
    run.rebuild_layers(
        Lake(spark, options.lake_dir), target_lake, options.layers, options.last_year
    )


def _resume(spark: SparkSession, options: argparse.Namespace) -> None:
    run.resume_run(_lake(spark, options), options.last_year)


def _validate(spark: SparkSession, options: argparse.Namespace) -> None:
    validate_lake(Lake(spark, options.lake_dir))


def _marts(spark: SparkSession, options: argparse.Namespace) -> None:
    output_lake = Lake(spark, options.output_dir, options.run_id)
    marts.publish_marts(options.silver_dir, output_lake, options.names)


def _compare(spark: SparkSession, options: argparse.Namespace) -> None:
    live_lake = Lake(spark, options.lake_dir)
    trial_lake = Lake(spark, options.trial_dir)
    _write_or_show(comparison.compare_lakes(live_lake, trial_lake), options)


def _archive(spark: SparkSession, options: argparse.Namespace) -> None:
    archive.archive_versions(
        _lake(spark, options), _get_archive(spark, options), options.before
    )


def _restore(spark: SparkSession, options: argparse.Namespace) -> None:
    archive.restore_months(
        _lake(spark, options), _get_archive(spark, options), options.months
    )


def _erase(spark: SparkSession, options: argparse.Namespace) -> None:
    requests = spark.read.parquet(options.requests)
    erasure.erase_people(_lake(spark, options), requests, _get_archive(spark, options))


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    query = get_export_queries()[options.name]
    _write_or_show(query(spark, options.export_dir or options.lake_dir), options)


def _write_or_show(result: DataFrame, options: argparse.Namespace) -> None:
    if options.output_dir:
        result.write.parquet(options.output_dir)
    else:
        result.show()


def _lake(spark: SparkSession, options: argparse.Namespace) -> Lake:
    return Lake(spark, options.lake_dir, options.run_id)


def _get_archive(spark: SparkSession, options: argparse.Namespace) -> Lake | None:
    return (
        Lake(spark, options.archive_dir, options.run_id)
        if options.archive_dir
        else None
    )


def _instant(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _month(text: str) -> str:
    return f"{datetime.strptime(text, '%Y%m'):%Y%m}"


def _build_quality_gates(options: argparse.Namespace) -> bronze.Gates:
    return bronze.Gates(
        options.expected_master_rows,
        options.expected_detail_rows,
        enforce_links=not options.allow_broken_links,
        enforce_months=not options.allow_bad_months,
    )


def _get_file_names(options: argparse.Namespace) -> bronze.FileNames:
    return bronze.FileNames(options.master_file, options.detail_file)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="coverlake", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable, description: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=description, description=description
        )
        subparser.set_defaults(command=handler)
        return subparser

    run_cmd = add_command("run", _run, "build a lake from a full CSV export")
    _add_csv_options(run_cmd, bronze.EXPORT_FILES)
    _add_writer_options(run_cmd)
    run_cmd.add_argument("--stages", nargs="+", choices=run.STAGES, default=run.STAGES)
    _add_quality_gate_options(run_cmd, bronze.Gates())

    apply_cmd = add_command(
        "apply", _apply, "merge a later CSV export into every layer"
    )
    _add_csv_options(apply_cmd, bronze.NEXT_EXPORT_FILES)
    _add_writer_options(apply_cmd)
    _add_quality_gate_options(apply_cmd, None)

    rebuild_cmd = add_command(
        "rebuild", _rebuild, "rebuild layers from the stored one before them"
    )
    rebuild_cmd.add_argument(
        "layers", nargs="+", choices=["silver", "gold", "validate"]
    )
    _add_writer_options(rebuild_cmd)
    rebuild_cmd.add_argument("--output-dir", help="another lake to write the layers to")

    _add_writer_options(
        add_command("resume", _resume, "finish a run that stopped after Bronze")
    )

    validate_cmd = add_command(
        "validate", _validate, "check stored Silver and Gold, changing nothing"
    )
    validate_cmd.add_argument("--lake-dir", required=True)

    marts_cmd = add_command(
        "marts", _marts, "publish reports from a stored Silver alone"
    )
    marts_cmd.add_argument(
        "names",
        nargs="+",
        choices=sorted(marts.MARTS),
        metavar="NAME",
        help="%(choices)s",
    )
    marts_cmd.add_argument(
        "--silver-dir", required=True, help="a lake or its silver folder"
    )
    marts_cmd.add_argument(
        "--output-dir", required=True, help="gets one folder per report"
    )
    _add_run_id(marts_cmd)

    compare_cmd = add_command(
        "compare", _compare, "list the rows in which two lakes differ"
    )
    compare_cmd.add_argument("--lake-dir", required=True)
    compare_cmd.add_argument("--trial-dir", required=True)
    compare_cmd.add_argument(
        "--output-dir", help="a new folder for the result; else it is shown"
    )

    archive_cmd = add_command(
        "archive", _archive, "move old superseded versions to an archive"
    )
    archive_cmd.add_argument(
        "--before", type=_instant, required=True, help="ISO time, by default UTC"
    )
    _add_archive_options(archive_cmd, required=True)

    restore_cmd = add_command(
        "restore", _restore, "move archived months back into the lake"
    )
    restore_cmd.add_argument("months", nargs="+", type=_month, metavar="YYYYMM")
    _add_archive_options(restore_cmd, required=True)

    erase_cmd = add_command(
        "erase", _erase, "erase people from every layer and restate Gold"
    )
    erase_cmd.add_argument(
        "--requests", required=True, help="Parquet with the column so_so_bhxh"
    )
    _add_archive_options(erase_cmd, required=False)

    query_cmd = add_command(
        "query", _query, "run an audit, report or model on a lake or an export"
    )
    query_cmd.add_argument(
        "name", choices=sorted(get_export_queries()), metavar="NAME", help="%(choices)s"
    )
    source_group = query_cmd.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--lake-dir", help="a built lake, whose stored layers are read"
    )
    source_group.add_argument("--export-dir", help="a folder of Parquet tables")
    query_cmd.add_argument(
        "--output-dir", help="a new folder for the result; else it is shown"
    )
    return parser


def _add_csv_options(parser: argparse.ArgumentParser, files: bronze.FileNames) -> None:
    parser.add_argument("--input-dir", required=True)
    parser.add_argument(
        "--master-file", default=files.master, help="a file or a folder of parts"
    )
    parser.add_argument(
        "--detail-file", default=files.detail, help="a file or a folder of parts"
    )


def _add_quality_gate_options(
    parser: argparse.ArgumentParser, defaults: bronze.Gates | None
) -> None:
    for table in ("master", "detail"):
        row_count = getattr(defaults, f"{table}_rows", None)
        parser.add_argument(
            f"--expected-{table}-rows",
            type=int,
            default=row_count,
            required=not defaults,
        )
    parser.add_argument(
        "--allow-broken-links", action="store_true", help="count them but go on"
    )
    parser.add_argument(
        "--allow-bad-months", action="store_true", help="count them but go on"
    )


def _add_writer_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--lake-dir", required=True)
    parser.add_argument(
        "--last-year", type=int, default=LAST_YEAR, help="of a valid period"
    )
    _add_run_id(parser)


def _add_archive_options(parser: argparse.ArgumentParser, required: bool) -> None:
    parser.add_argument("--lake-dir", required=True)
    parser.add_argument(
        "--archive-dir", required=required, help="holds the lake's old versions"
    )
    _add_run_id(parser)


def _add_run_id(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--run-id", help="a retry with the same id takes over a stale lock"
    )
