"""Command-line interface. Jobs that fail on bad data exit with status 1 and a one-line error."""

import argparse
import sys
from collections.abc import Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from launchboard.jobs import JobFailed, layers
from launchboard.jobs.audit import SUITE_BY_RELATION, audit_warehouse
from launchboard.jobs.backfill import backfill_calendar
from launchboard.jobs.catch_up import catch_up
from launchboard.jobs.daily import TASKS, DailyJob
from launchboard.jobs.publish import PublishedReports
from launchboard.operators.ledger import COUNTERS
from launchboard.operators.models import TITLE_PAGE_PREFIX
from launchboard.operators.quality import format_failures
from launchboard.plans.registry import discover_queries
from launchboard.session import build_session
from launchboard.sinks.digest import DEFAULT_SOURCE
from launchboard.sources.page_files import read_page_files, read_run_folder
from launchboard.sources.service import CatalogService
from launchboard.sources.tables import read_table, stream_table
from launchboard.sources.transport import (
    DEFAULT_CONNECTIONS,
    API_KEY_ENV_VAR,
    FetchPolicy,
    HttpTransport,
)
from launchboard.storage.merging import DEFAULT_BUCKETS
from launchboard.storage.scratch import checkpointed
from launchboard.storage.warehouse import Warehouse
from launchboard.streaming.edits import ReleaseDateStream, TrendingStream
from launchboard.streaming.monitoring import (
    FetchHealthStream,
    LedgerStream,
    StalledRunStream,
)
from launchboard.streaming.snapshots import CalendarStream, SnapshotIngestStream

STREAMS = {
    job.name: job
    for job in (
        SnapshotIngestStream,
        CalendarStream,
        LedgerStream,
        StalledRunStream,
        FetchHealthStream,
        ReleaseDateStream,
        TrendingStream,
    )
}
_MAX_RUNS_SHOWN = 50


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(argv)
    try:
        options.command(spark or build_session(settings=dict(options.conf)), options)
    except JobFailed as error:
        print(error, file=sys.stderr)
        return 1
    return 0


def _cmd_run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load a date, rebuild the marts, enforce the quality gate and publish reports."""
    result = _build_daily_job(spark, options).run()
    print(_format_report_summary(result.reports))
    _show_runs(result.verdicts)


def _cmd_catch_up(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load missed or refetched dates, then validate and publish each from its own snapshot."""
    result = catch_up(
        Warehouse(spark, options.warehouse, options.buckets),
        read_table(spark, options.data_dir, "api_pages"),
        options.reports_dir or f"{options.warehouse}/reports",
        options.dates,
        options.page_prefix,
        options.source_line,
    )
    for day, day_result in result.days.items():
        print(
            f"{day}: {_format_report_summary(day_result.reports) if day_result.reports else day_result.outcome}"
        )
    _show_runs(result.verdicts)
    if result.unpublished():
        raise JobFailed(
            f"Nothing was published for {', '.join(map(str, result.unpublished()))}."
        )


def _cmd_ingest(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load a date without building models or reports."""
    _show_runs(_build_daily_job(spark, options).load())


def _cmd_test(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run the data tests and quality gate rules without modifying the warehouse."""
    results_df = checkpointed(
        audit_warehouse(Warehouse(spark, options.warehouse), options.relations)
    )
    _write_or_show(results_df.orderBy(F.desc("failures"), *results_df.columns), options)
    if failed_rules := results_df.filter(F.col("failures") > 0).collect():
        raise JobFailed(f"The warehouse breaks {format_failures(failed_rules)}.")


def _cmd_task(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a single task of the daily job, for use by a scheduler."""
    print(
        f"{options.task}: {_build_daily_job(spark, options).run_task(options.task)} rows"
    )


def _cmd_resume(spark: SparkSession, options: argparse.Namespace) -> None:
    """Resume the daily job from the first task that has not succeeded."""
    job = _build_daily_job(spark, options)
    job.resume()
    job.task_log().orderBy("task_no").show()


def _cmd_import(spark: SparkSession, options: argparse.Namespace) -> None:
    """Initialize a warehouse from an existing snapshot history and run ledger."""
    warehouse = Warehouse(spark, options.warehouse, options.buckets)
    warehouse.import_history(read_table(spark, options.data_dir, "game_snapshots"))
    warehouse.import_ledger(read_table(spark, options.data_dir, "ingestion_runs"))


def _cmd_backfill(spark: SparkSession, options: argparse.Namespace) -> None:
    """Backfill the release calendar for past snapshot dates."""
    warehouse = Warehouse(spark, options.warehouse)
    backfill_calendar(
        warehouse.calendar_history, warehouse.history.read(), options.dates
    )


def _cmd_stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a streaming job on all available input, or indefinitely with --every."""
    job = STREAMS[options.stream](Warehouse(spark, options.warehouse, options.buckets))
    stream_df = stream_table(
        spark, options.data_dir, job.input_table, options.files_per_batch
    )
    if options.every:
        job.start(stream_df, processingTime=options.every).awaitTermination()
    else:
        _write_or_show(job.catch_up(stream_df), options)


def _cmd_query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a named query on a directory of input tables, or on a warehouse's history and ledger."""
    _write_or_show(
        discover_queries()[options.query](spark, options.data_dir or options.warehouse),
        options,
    )


def _cmd_sql(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run Spark SQL on a warehouse's raw tables and models."""
    layers.register_views(Warehouse(spark, options.warehouse))
    _write_or_show(spark.sql(options.statement), options)


def _format_report_summary(reports: PublishedReports) -> str:
    return f"{reports.calendar_rows} titles in {reports.calendar_path}, {reports.digest_path}"


def _show_runs(verdicts_df: DataFrame) -> None:
    """Print a preview of the runs, failures first, and the totals. The ledger has the full list."""
    verdicts_df.orderBy("status", "snapshot_date", "run_id").show(
        _MAX_RUNS_SHOWN, truncate=False
    )
    totals = (F.sum(name).alias(name) for name in COUNTERS)
    verdicts_df.groupBy("status", "failure").agg(
        F.count("*").alias("runs"), *totals
    ).show()


def _write_or_show(df: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(truncate=40)


def _build_daily_job(spark: SparkSession, options: argparse.Namespace) -> DailyJob:
    return DailyJob(
        Warehouse(spark, options.warehouse, options.buckets),
        options.as_of,
        _resolve_source(spark, options),
        options.reports_dir or f"{options.warehouse}/reports",
        options.max_pages,
        page_prefix=options.page_prefix,
        source_line=options.source_line,
    )


def _resolve_source(
    spark: SparkSession, options: argparse.Namespace
) -> DataFrame | CatalogService | None:
    if options.data_dir:
        return read_table(spark, options.data_dir, "api_pages")
    if options.page_files:
        return read_page_files(spark, options.page_files, options.as_of)
    if options.run_folder:
        return read_run_folder(
            spark, options.run_folder, options.as_of, f"files-{options.as_of}"
        )
    if options.service_url:
        policy = FetchPolicy(
            options.page_size,
            options.max_pages,
            options.attempts,
            options.backoff,
            options.timeout,
            slice_days=options.slice_days,
        )
        transport = HttpTransport(options.service_url, connections=options.connections)
        return CatalogService(transport, policy)
    return None


def _build_parser() -> argparse.ArgumentParser:
    warehouse_args = argparse.ArgumentParser(add_help=False)
    warehouse_args.add_argument(
        "--warehouse", required=True, help="root folder of the stored tables"
    )
    warehouse_args.add_argument(
        "--buckets", type=int, default=DEFAULT_BUCKETS, help="for new title tables"
    )
    output_args = argparse.ArgumentParser(add_help=False)
    output_args.add_argument(
        "--output", help="new Parquet folder for the result; else it is previewed"
    )
    report_args = _build_report_options_parser()
    daily_args = _build_daily_options_parser()

    parser = argparse.ArgumentParser(
        prog="launchboard", description="Release analytics on Spark."
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=lambda setting: setting.partition("=")[::2],
        metavar="NAME=VALUE",
        help="a Spark setting that overrides the library's default",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, parents=parents, help=handler.__doc__)
        subparser.set_defaults(command=handler)
        return subparser

    add_command("run", _cmd_run, warehouse_args, daily_args)
    add_command("ingest", _cmd_ingest, warehouse_args, daily_args)
    add_command("task", _cmd_task, warehouse_args, daily_args).add_argument(
        "task", choices=TASKS
    )
    add_command("resume", _cmd_resume, warehouse_args, daily_args)
    add_command("sql", _cmd_sql, warehouse_args, output_args).add_argument("statement")
    add_command("import", _cmd_import, warehouse_args).add_argument(
        "--data-dir", required=True
    )

    catch_up_parser = add_command(
        "catch-up", _cmd_catch_up, warehouse_args, report_args
    )
    catch_up_parser.add_argument(
        "--data-dir", required=True, help="folder with the table api_pages"
    )
    catch_up_parser.add_argument(
        "--dates", nargs="+", type=date.fromisoformat, help="default: all landed"
    )

    test_parser = add_command("test", _cmd_test, warehouse_args, output_args)
    test_parser.add_argument(
        "--relations", nargs="+", choices=SUITE_BY_RELATION, help="default: all"
    )

    backfill_parser = add_command("backfill", _cmd_backfill, warehouse_args)
    backfill_parser.add_argument(
        "--dates", nargs="+", type=date.fromisoformat, help="default: all"
    )

    stream_parser = add_command("stream", _cmd_stream, warehouse_args, output_args)
    stream_parser.add_argument("stream", choices=STREAMS)
    stream_parser.add_argument(
        "--data-dir", required=True, help="folder with the table to follow"
    )
    stream_parser.add_argument(
        "--every", help="pause between batches, such as '1 minute'"
    )
    stream_parser.add_argument("--files-per-batch", type=int)

    query_parser = add_command("query", _cmd_query, output_args)
    query_parser.add_argument(
        "query", choices=discover_queries(), metavar="query", help="%(choices)s"
    )
    input_group = query_parser.add_mutually_exclusive_group(required=True)
    input_group.add_argument("--data-dir", help="folder of input tables")
    input_group.add_argument("--warehouse", help="root folder of the stored tables")
    return parser


def _build_report_options_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument("--reports-dir", help="default: <warehouse>/reports")
    parser.add_argument(
        "--page-prefix", default=TITLE_PAGE_PREFIX, help="start of a title's link"
    )
    parser.add_argument(
        "--source-line", default=DEFAULT_SOURCE, help="credit in the digest"
    )
    return parser


def _build_daily_options_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        add_help=False, parents=[_build_report_options_parser()]
    )
    today = datetime.now(UTC).date()
    policy = FetchPolicy()
    parser.add_argument(
        "--as-of", type=date.fromisoformat, default=today, help="default: today"
    )
    parser.add_argument("--max-pages", type=int, help="cap per segment; default: none")

    source_group = parser.add_mutually_exclusive_group()
    source_group.add_argument(
        "--data-dir", help="load from the table api_pages in this folder"
    )
    source_group.add_argument(
        "--page-files", help="load <date>/<run>/<segment>_page_<n>.json files"
    )
    source_group.add_argument(
        "--run-folder", help="load one folder of <segment>_page_<n>.json files"
    )
    source_group.add_argument(
        "--service-url", help=f"fetch live, with the key in {API_KEY_ENV_VAR}"
    )

    service_group = parser.add_argument_group("live service")
    service_group.add_argument("--page-size", type=int, default=policy.page_size)
    service_group.add_argument("--connections", type=int, default=DEFAULT_CONNECTIONS)
    service_group.add_argument(
        "--slice-days", type=int, default=policy.slice_days, help="dates per task"
    )
    service_group.add_argument("--attempts", type=int, default=policy.attempts)
    service_group.add_argument(
        "--backoff", type=float, default=policy.backoff_seconds, help="seconds"
    )
    service_group.add_argument(
        "--timeout", type=float, default=policy.timeout_seconds, help="seconds"
    )
    return parser
