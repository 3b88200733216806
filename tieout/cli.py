"""Check customers' partner assignments and tax IDs across sales organisations."""

import argparse
import logging
from collections.abc import Sequence
from contextlib import nullcontext
from datetime import date
from enum import IntEnum

from pyspark.sql import DataFrame, SparkSession

from tieout.analysis.corrections import plan_corrections, save_corrections
from tieout.analysis.diagnostics import folders_over_alert_threshold
from tieout.analysis.lifetimes import backlog
from tieout.errors import InputError, EmptyRequestError
from tieout.groups import DEFAULT_GROUPS, OrgGroups
from tieout.jobs.audit import audit, detect_changed_files
from tieout.jobs.backfill import DATES_PER_BATCH, backfill
from tieout.jobs.diagnose import save_diagnostics
from tieout.jobs.handover import EXPORTERS, publish_exceptions, publish_reports
from tieout.jobs.reconcile import MAX_CONCURRENT_GROUPS, reconcile_tables
from tieout.jobs.refresh import refresh
from tieout.jobs.repair import repair_and_check
from tieout.jobs.snapshots import Snapshots
from tieout.jobs.stores import ExceptionStore, LinkStore, MasterStore
from tieout.jobs.trace import save_trace
from tieout.jobs.workbooks import WorkbookRun
from tieout.notices import announce, log, notices_beside
from tieout.operators.exceptions import merge_exceptions
from tieout.plans.modes import Mode, RunRequest
from tieout.plans.reconciliation import Reconciliation
from tieout.plans.text_extracts import read_text_extracts
from tieout.queries import catalog
from tieout.rules import Rules
from tieout.session import session_builder
from tieout.sinks.reports import GroupReports, ReportSet, read_archive
from tieout.sources.delimited import ENCODINGS, Dialect
from tieout.sources.directory import list_directory, with_shared_exceptions
from tieout.sources.tables import ExtractTables, read_groups, read_table
from tieout.storage.scratch import scratch_space
from tieout.streaming.base import read_table_stream
from tieout.streaming.findings import OpenFindings
from tieout.streaming.intake import WorkbookIngest
from tieout.streaming.links import LinkIngest
from tieout.streaming.master import MasterSurvivorship
from tieout.streaming.settling import FileStabilityTracker

Options = argparse.Namespace
MAX_ROWS_SHOWN = 50

# Streaming job name -> (input table, factory taking the extract tables and the job's state path).
STREAMS = {
    "links": ("partner_links", lambda tables, path: LinkIngest(tables.spark, path)),
    "master": (
        "master_rows",
        lambda tables, path: MasterSurvivorship(tables.spark, path),
    ),
    "findings": ("partner_links", OpenFindings),
    "intake": (
        "workbooks",
        lambda tables, path: WorkbookIngest(tables.spark, path, tables.groups),
    ),
    "settling": (
        "file_stats",
        lambda tables, path: FileStabilityTracker(tables.spark, path),
    ),
}


class ExitStatus(IntEnum):
    """The exit status of a command."""

    OK = 0
    FAILED = 1
    REFUSED = 2


def main(argv: Sequence[str] | None = None) -> int:
    parser = _build_parser()
    options = parser.parse_args(argv)
    if getattr(options, "exception_file", None) and not options.directory:
        parser.error("--exception-file goes with --directory")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    spark = session_builder().getOrCreate()
    try:
        with scratch_space(spark), notices_beside(getattr(options, "output", None)):
            return (
                ExitStatus.OK if options.command(spark, options) else ExitStatus.FAILED
            )
    except (InputError, EmptyRequestError) as error:
        log.error("%s", error)
        return ExitStatus.REFUSED


def run_reconcile(spark: SparkSession, options: Options) -> bool:
    """Reconcile the extract tables and save a dated report for each group."""
    return _reconcile(_load_extract_tables(spark, options), options)


def run_reconcile_text(spark: SparkSession, options: Options) -> bool:
    """Reconcile a directory of delimited text extracts and save a dated report for each group."""
    groups = _build_request(options).wanted_groups(
        spark, _groups_from_options(options) or DEFAULT_GROUPS
    )
    dialect = Dialect(options.delimiter, options.encoding)
    return _reconcile(
        read_text_extracts(spark, options.directory, groups, dialect), options
    )


def run_backfill(spark: SparkSession, options: Options) -> bool:
    """Backfill reports for past dates and show how many findings each run opened and closed."""
    tables = _load_extract_tables(spark, options)
    outcomes = backfill(
        tables, options.output, options.run_dates, dates_at_once=options.at_once
    )
    counts = backlog(read_archive(spark, options.output))
    counts.orderBy("group_name", "folder", "run_date").show(MAX_ROWS_SHOWN)
    return all(outcome.succeeded for outcome in outcomes.values())


def run_reconcile_workbooks(spark: SparkSession, options: Options) -> bool:
    """Reconcile workbook files and save a dated report for each delivery and group."""
    files, groups = _load_workbook_inputs(spark, options)
    request = _build_request(options)
    rules = _rules(options)
    run = WorkbookRun(files, groups, options.run_date, request, rules, options.salvage)
    outcome = run.save(options.output)
    _publish_reports(outcome.reports, options)
    return outcome.succeeded


def run_snapshot(spark: SparkSession, options: Options) -> bool:
    """Snapshot exactly the files that a run reads, and fail if any changes during the copy."""
    snapshots = Snapshots(spark, options.output)
    failed_deliveries = snapshots.take(*_load_workbook_inputs(spark, options))
    snapshots.decisions().groupBy("decision").count().orderBy("decision").show()
    return failed_deliveries == 0


def run_trace(spark: SparkSession, options: Options) -> bool:
    """Save the lineage (source files and sheet rows) of each customer with findings."""
    save_trace(
        WorkbookRun(*_load_workbook_inputs(spark, options), options.run_date),
        options.output,
    )
    return True


def run_repair(spark: SparkSession, options: Options) -> bool:
    """Convert legacy, markup and corrupt extracts to workbooks and reconcile the repaired copy."""
    files, groups = _load_workbook_inputs(spark, options, "mixed_workbooks")
    repair_results, outcome = repair_and_check(
        files, groups, options.output, options.run_date
    )
    repair_results.groupBy("status_before", "status_after").count().show()
    return outcome.succeeded


def run_exceptions(spark: SparkSession, options: Options) -> bool:
    """Export each delivery's merged exception list as a workbook and as text."""
    publish_exceptions(_load_workbook_inputs(spark, options)[0], options.output)
    return True


def run_corrections(spark: SparkSession, options: Options) -> bool:
    """Save the link changes that resolve findings, and the customers that need manual review."""
    plan = plan_corrections(Reconciliation.of(_load_extract_tables(spark, options)))
    save_corrections(plan, options.output).groupBy("plan_action").count().show(
        truncate=False
    )
    return True


def run_diagnose(spark: SparkSession, options: Options) -> bool:
    """Show and save diagnostics for a directory of workbooks or for the extract tables."""
    if options.directory or options.snapshot:
        inputs = WorkbookRun(
            *_load_workbook_inputs(spark, options), options.run_date
        ).staged()
    else:
        tables = _load_extract_tables(spark, options)
        inputs = nullcontext((Reconciliation.of(tables), tables.folders))
    with inputs as (reconciliation, folders, *_):
        diagnostics = save_diagnostics(
            reconciliation, folders, options.output, options.run_date
        )
    for name, df in diagnostics.items():
        print(name)
        df.orderBy(*reconciliation.by, *df.columns).show(MAX_ROWS_SHOWN)
    return True


def run_audit(spark: SparkSession, options: Options) -> bool:
    """Report extract files that are not workbooks, and fail if there are any."""
    bad_file_count = audit(*_load_workbook_inputs(spark, options)).failures
    print(f"Bad files: {bad_file_count}")
    return bad_file_count == 0


def run_guard(spark: SparkSession, options: Options) -> bool:
    """List files detected as modified after they were read, and fail if there are any."""
    files, file_stats = (
        read_table(spark, options.input, name) for name in ("workbooks", "file_stats")
    )
    return detect_changed_files(files, file_stats).failures == 0


def run_merge(spark: SparkSession, options: Options) -> bool:
    """Merge the extract tables into the stored master, link table and exception list."""
    tables = ExtractTables(spark, options.input)
    tables.validate()
    MasterStore(spark, f"{options.state}/master").merge(tables.master_rows)
    LinkStore(spark, f"{options.state}/links").load(tables.link_rows)
    exceptions = merge_exceptions(tables.exception_rows)
    ExceptionStore(spark, f"{options.state}/exceptions").merge(exceptions)
    return True


def run_stream(spark: SparkSession, options: Options) -> bool:
    """Start or resume a streaming job that processes new files in an input table."""
    table_name, job_factory = STREAMS[options.name]
    job = job_factory(
        ExtractTables(spark, options.input), f"{options.state}/stream_{options.name}"
    )
    stream = read_table_stream(
        spark, options.input, table_name, options.files_per_batch
    )
    job.start(stream, options.every).awaitTermination()
    job.result().show(MAX_ROWS_SHOWN)
    return True


def run_query(spark: SparkSession, options: Options) -> bool:
    """Run a predefined query and either show its first rows or save the full result."""
    result = catalog()[options.name](spark, options.input)
    if options.result_folder:
        result.write.parquet(options.result_folder)
    else:
        result.show(MAX_ROWS_SHOWN)
    return True


def _build_request(options: Options) -> RunRequest:
    return RunRequest(options.mode, tuple(options.folders), options.group)


def _rules(options: Options) -> Rules:
    return Rules(match_blank_tax_ids=not options.skip_blank_tax_ids)


def _groups_from_options(options: Options) -> OrgGroups | None:
    return OrgGroups.of(dict(options.groups)) if options.groups else None


def _load_extract_tables(spark: SparkSession, options: Options) -> ExtractTables:
    tables = ExtractTables(spark, options.input)
    if options.groups:
        tables.groups = _groups_from_options(options)
    return tables


def _load_workbook_inputs(
    spark: SparkSession, options: Options, table_name: str = "workbooks"
) -> tuple[DataFrame, OrgGroups]:
    """Return the input files and the grouping. Files in a directory are listed but not read."""
    groups_override = _groups_from_options(options)
    if options.directory:
        files = list_directory(spark, options.directory, options.delivery_id)
        if options.exception_file:
            files = with_shared_exceptions(files, options.exception_file)
        return files, groups_override or DEFAULT_GROUPS
    if options.snapshot:
        snapshots = Snapshots(spark, options.snapshot)
        return snapshots.files(), groups_override or snapshots.groups()
    files = read_table(spark, options.input, table_name)
    return files, groups_override or read_groups(spark, options.input)


def _reconcile(tables: ExtractTables, options: Options) -> bool:
    reports = GroupReports(tables.spark, options.output, options.run_date)
    run_args = (
        tables,
        reports,
        _build_request(options),
        _rules(options),
        options.groups_at_once,
    )
    outcome = (
        refresh(*run_args).outcome
        if options.only_changed
        else reconcile_tables(*run_args)
    )
    _publish_reports(reports.read(outcome.saved), options)
    return outcome.succeeded


def _publish_reports(reports: ReportSet, options: Options) -> None:
    export_paths = publish_reports(
        reports, options.output, options.run_date, options.export
    )
    for export_format, path in export_paths.items():
        log.info("The %s export is in %s", export_format, path)
    alert_folders = folders_over_alert_threshold(reports.mismatch, reports.by)
    announce(alert_folders, "Folders whose order-block columns may still be exchanged")
    sorted_summary = reports.summary.orderBy(*reports.by, "group_name", "group_pos")
    sorted_summary.drop("group_pos", "mismatch_sheet", "bill_to_sheet").show(
        MAX_ROWS_SHOWN, truncate=False
    )


def _parse_positive_int(text: str) -> int:
    if not text.isdecimal() or int(text) < 1:
        raise argparse.ArgumentTypeError(f"expected a positive number but got {text!r}")
    return int(text)


def _parse_folder_list(text: str) -> list[str]:
    return [folder.strip() for folder in text.split(",") if folder.strip()]


def _parse_named_group(text: str) -> tuple[str, list[str]]:
    name, _, folders = text.partition("=")
    if not _parse_folder_list(folders):
        raise argparse.ArgumentTypeError(
            f"expected NAME=FOLDER,FOLDER but got {text!r}"
        )
    return name, _parse_folder_list(folders)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tieout", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, command, arg_builders in [
        (
            "reconcile",
            run_reconcile,
            [
                _add_table_args,
                _add_grouping_args,
                _add_run_args,
                _add_group_processing_args,
            ],
        ),
        (
            "reconcile-text",
            run_reconcile_text,
            [
                _add_text_directory_args,
                _add_grouping_args,
                _add_run_args,
                _add_group_processing_args,
            ],
        ),
        (
            "backfill",
            run_backfill,
            [_add_table_args, _add_grouping_args, _add_date_args],
        ),
        (
            "reconcile-workbooks",
            run_reconcile_workbooks,
            [_add_file_args, _add_grouping_args, _add_run_args, _add_salvage_args],
        ),
        (
            "snapshot",
            run_snapshot,
            [_add_file_args, _add_grouping_args, _add_output_args],
        ),
        ("trace", run_trace, [_add_file_args, _add_grouping_args, _add_output_args]),
        ("repair", run_repair, [_add_file_args, _add_grouping_args, _add_output_args]),
        (
            "exceptions",
            run_exceptions,
            [_add_file_args, _add_grouping_args, _add_output_args],
        ),
        (
            "corrections",
            run_corrections,
            [_add_table_args, _add_grouping_args, _add_output_args],
        ),
        (
            "diagnose",
            run_diagnose,
            [_add_file_args, _add_grouping_args, _add_output_args],
        ),
        ("audit", run_audit, [_add_file_args, _add_grouping_args, _add_notice_args]),
        ("guard", run_guard, [_add_table_args, _add_notice_args]),
        ("merge", run_merge, [_add_table_args, _add_state_args]),
        ("stream", run_stream, [_add_stream_args, _add_table_args, _add_state_args]),
        ("query", run_query, [_add_query_args, _add_table_args]),
    ]:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for add_args in arg_builders:
            add_args(subparser)
    return parser


def _add_table_args(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--input", required=True, help="folder of the Parquet input tables"
    )


def _add_file_args(parser: argparse.ArgumentParser) -> None:
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--directory", help="directory with a folder of workbooks per organisation"
    )
    source.add_argument("--input", help="folder of the Parquet input tables")
    source.add_argument(
        "--snapshot", help="folder that the command `snapshot` has saved under"
    )
    parser.add_argument(
        "--delivery-id",
        type=int,
        default=1,
        help="the number to report a directory under",
    )
    parser.add_argument(
        "--exception-file",
        help="an exception workbook outside the directory, with the last word",
    )


def _add_text_directory_args(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--directory",
        required=True,
        help="directory with a folder of .csv files per organisation",
    )
    parser.add_argument(
        "--delimiter", default=Dialect.delimiter, help="default: a comma"
    )
    parser.add_argument("--encoding", choices=ENCODINGS, default=Dialect.encoding)


def _add_date_args(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--output", required=True, help="folder to save the reports under"
    )
    parser.add_argument(
        "--run-dates", required=True, nargs="+", type=date.fromisoformat
    )
    parser.add_argument(
        "--at-once",
        type=_parse_positive_int,
        default=DATES_PER_BATCH,
        help="the dates to check in one plan",
    )


def _add_grouping_args(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--groups",
        nargs="+",
        type=_parse_named_group,
        metavar="NAME=FOLDERS",
        help="a grouping in place of the input's or the default one",
    )


def _add_output_args(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--output", required=True, help="folder to save the results under"
    )
    parser.add_argument(
        "--run-date",
        type=date.fromisoformat,
        default=date.today(),
        help="default: today",
    )


def _add_notice_args(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--output", help="folder to save the lists under; default: the shared one"
    )


def _add_run_args(parser: argparse.ArgumentParser) -> None:
    _add_output_args(parser)
    parser.add_argument("--mode", type=Mode, choices=list(Mode), default=Mode.PAIRS)
    parser.add_argument(
        "--folders", type=_parse_folder_list, default=[], help="such as 3804,3801"
    )
    parser.add_argument("--group", help="the group to run in mode one_pair")
    parser.add_argument("--export", nargs="+", choices=EXPORTERS, default=[])
    parser.add_argument(
        "--skip-blank-tax-ids",
        action="store_true",
        help="do not offer bill-tos without a tax ID to ship-tos without one",
    )


def _add_group_processing_args(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--groups-at-once",
        type=_parse_positive_int,
        default=MAX_CONCURRENT_GROUPS,
        help="1 runs the groups in turn",
    )
    parser.add_argument(
        "--only-changed",
        action="store_true",
        help="reuse the saved lines of groups whose input is the same as at their last such run",
    )


def _add_salvage_args(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--salvage",
        action="store_true",
        help="use the rows that can be saved from damaged files",
    )


def _add_state_args(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--state", required=True, help="folder of the tables kept between runs"
    )


def _add_stream_args(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("name", choices=STREAMS)
    parser.add_argument(
        "--every", help="keep running, and look at an interval like '1 minute'"
    )
    parser.add_argument(
        "--files-per-batch", type=_parse_positive_int, help="default: all new files"
    )


def _add_query_args(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "name", choices=sorted(catalog()), metavar="NAME", help="%(choices)s"
    )
    parser.add_argument(
        "--output",
        dest="result_folder",
        help="a new folder to save the result in, as Parquet",
    )
