"""The daily job: load a date, rebuild the models, enforce the quality gate and publish reports.

It runs end to end, or as six tasks that share state only through stored tables and files, so an
external scheduler can run each task as a separate Spark application.
"""

import json
import logging
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from launchboard import schemas
from launchboard.jobs import LoadRejected, UpstreamTaskNotReady, ingest, layers, publish
from launchboard.operators.loads import filter_succeeded_runs
from launchboard.operators.models import TITLE_PAGE_PREFIX, base_games
from launchboard.sinks.digest import DEFAULT_SOURCE
from launchboard.sources.service import CatalogService
from launchboard.storage import files
from launchboard.storage.warehouse import Warehouse

TASKS = ("ingest", *layers.LAYERS, "quality", "export")
TASK_LOG_SCHEMA = schemas.struct_of(
    task_no=schemas.INT,
    task=schemas.STRING,
    status=schemas.STRING,
    row_count=schemas.LONG,
)

# These models only rename and cast raw columns, so they are excluded from a layer's row count.
_PASS_THROUGH_MODELS = ("base_games", "base_runs")

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class DailyRunResult:
    """The status and counters of each ingestion run for a date, plus the published reports."""

    verdicts: DataFrame
    reports: publish.PublishedReports


@dataclass(frozen=True)
class DailyJob:
    """The daily pipeline for a single as-of date.

    ``source`` is a DataFrame of landed responses, limited to ``max_pages``, or the live service.
    It is only required for loading. ``page_prefix`` is the URL prefix for title links, and
    ``source_line`` is the attribution shown in the digest.
    """

    warehouse: Warehouse
    as_of: date
    source: DataFrame | CatalogService | None
    reports_dir: str
    max_pages: int | None = None
    retries: int = 1
    page_prefix: str = TITLE_PAGE_PREFIX
    source_line: str = DEFAULT_SOURCE

    def run(self) -> DailyRunResult:
        """Run the job end to end. Raises without publishing if the load or quality gate fails."""
        if self._status(TASKS[0]):
            self._skip_from(TASKS[0])
        verdicts_df = self.load()
        games_df = self._games()
        layers.rebuild_marts(self.warehouse, games_df)
        publish.enforce_gate(self.warehouse, games_df)
        return DailyRunResult(verdicts_df, self._export())

    def load(self) -> DataFrame:
        """Ingest the date's runs and return their statuses. Raises if no run succeeded."""
        if self.source is None:
            raise ValueError("Loading needs a source of pages.")
        if isinstance(self.source, CatalogService):
            verdicts_df = ingest.ingest_from_service(
                self.warehouse, self.source, self.as_of
            )
        else:
            responses_df = self.source.filter(
                F.col("snapshot_date") == F.lit(self.as_of)
            )
            verdicts_df = ingest.ingest_pages(
                self.warehouse, responses_df, self.max_pages
            )
        if filter_succeeded_runs(verdicts_df).isEmpty():
            raise LoadRejected(
                f"No run of {self.as_of} succeeded; the ledger tells why."
            )
        return verdicts_df

    def run_task(self, task: str) -> int:
        """Run one task with retries, log its final status and return its row count.

        Raises unless all upstream tasks have succeeded. Downstream tasks are marked as skipped
        until they are rerun on this task's output.
        """
        for upstream_task in TASKS[: TASKS.index(task)]:
            if self._status(upstream_task) != "succeeded":
                raise UpstreamTaskNotReady(
                    f"Task {task} of {self.as_of} waits for {upstream_task} to succeed."
                )
        self._skip_from(task)
        for retries_left in range(self.retries, -1, -1):
            try:
                row_count = self._perform(task)
                break
            except Exception as error:
                logger.warning("Task %s of %s failed: %s", task, self.as_of, error)
                if not retries_left:
                    self._log(task, "failed", getattr(error, "row_count", None))
                    raise
        self._log(task, "succeeded", row_count)
        return row_count

    def resume(self, until: str = TASKS[-1]) -> None:
        """Run tasks in order through ``until``, starting at the first that has not succeeded."""
        for task in TASKS[: TASKS.index(until) + 1]:
            if self._status(task) != "succeeded":
                self.run_task(task)

    def task_log(self) -> DataFrame:
        """Return the logged status of each task."""
        return self.warehouse.spark.read.schema(TASK_LOG_SCHEMA).json(self._log_folder)

    def _perform(self, task: str) -> int:
        if task == "ingest":
            self.load()
            return self.warehouse.history.read().count()
        if task == "quality":
            publish.enforce_gate(self.warehouse, self._games())
            return 0
        if task == "export":
            return self._export().calendar_rows
        model_dfs = layers.build_layer(self.warehouse, task, self._games())
        derived_dfs = [
            model_dfs[name].select()
            for name in model_dfs
            if name not in _PASS_THROUGH_MODELS
        ]
        return reduce(DataFrame.union, derived_dfs).count()

    def _games(self) -> DataFrame:
        return base_games(self.warehouse.history.latest(), self.page_prefix)

    def _export(self) -> publish.PublishedReports:
        return publish.export_reports(
            self.warehouse, self.reports_dir, self.as_of, self.source_line
        )

    @property
    def _log_folder(self) -> str:
        return f"{self.warehouse.root}/task_log/{self.as_of}"

    def _status(self, task: str) -> str | None:
        entry = files.read_text(self.warehouse.spark, f"{self._log_folder}/{task}.json")
        return json.loads(entry)["status"] if entry else None

    def _skip_from(self, task: str) -> None:
        for stale_task in reversed(TASKS[TASKS.index(task) :]):
            if self._status(stale_task) != "skipped":
                self._log(stale_task, "skipped")

    def _log(self, task: str, status: str, row_count: int | None = None) -> None:
        values = (TASKS.index(task) + 1, task, status, row_count)
        entry = json.dumps(dict(zip(TASK_LOG_SCHEMA.names, values, strict=True)))
        files.write_text(self.warehouse.spark, f"{self._log_folder}/{task}.json", entry)
