"""Run the data quality gate and publish the reports."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from launchboard.jobs import QualityGateFailed
from launchboard.operators import models, quality
from launchboard.operators.rules import QUALITY_GATE_RULES
from launchboard.session import run_concurrently
from launchboard.sinks.calendar_csv import export_calendar
from launchboard.sinks.digest import DEFAULT_SOURCE, export_digest
from launchboard.storage.warehouse import Warehouse


@dataclass(frozen=True)
class PublishedReports:
    """Output paths and calendar row count of the reports published for one date."""

    calendar_path: str
    digest_path: str
    calendar_rows: int


def get_gate_relations(
    warehouse: Warehouse, games_df: DataFrame
) -> dict[str, DataFrame]:
    """Return the relations to validate: the stored marts and models of their source games."""
    return {
        "release_calendar": warehouse.calendar.read(),
        "top_titles": warehouse.top_titles.read(),
        "platform_bridge": models.platform_bridge(games_df),
        "release_cohorts": models.release_cohorts(games_df),
        "base_games": games_df,
    }


def build_gate_report(warehouse: Warehouse, games_df: DataFrame) -> DataFrame:
    """Return each gate rule's failure count, with the overall ``gate_passed`` flag on every row."""
    results_df = quality.evaluate_rules(
        QUALITY_GATE_RULES, get_gate_relations(warehouse, games_df)
    ).drop("rows_affected")
    return results_df.agg(
        F.collect_list(F.struct(*results_df.columns)).alias("rules"),
        F.bool_and(F.col("failures") == 0).alias("gate_passed"),
    ).select(F.inline("rules"), "gate_passed")


def enforce_gate(warehouse: Warehouse, games_df: DataFrame) -> None:
    """Evaluate every gate rule and raise :class:`QualityGateFailed` listing any that failed."""
    results_df = quality.evaluate_rules(
        QUALITY_GATE_RULES, get_gate_relations(warehouse, games_df)
    )
    failed_rules = results_df.filter(F.col("failures") > 0).collect()
    if failed_rules:
        message = f"The marts break {quality.format_failures(failed_rules)}."
        raise QualityGateFailed(
            message, row_count=sum(rule.failures for rule in failed_rules)
        )


def export_reports(
    warehouse: Warehouse, reports_dir: str, as_of: date, source: str = DEFAULT_SOURCE
) -> PublishedReports:
    """Export the stored marts as the CSV calendar and the digest, both named by ``as_of``."""
    calendar_df = warehouse.calendar.read()
    top_titles_df = warehouse.top_titles.read()
    calendar_export, digest_export = run_concurrently(
        warehouse.spark,
        lambda: export_calendar(calendar_df, reports_dir, as_of),
        lambda: export_digest(calendar_df, top_titles_df, reports_dir, as_of, source),
    )
    return PublishedReports(
        calendar_export.path, digest_export.path, calendar_export.rows
    )
