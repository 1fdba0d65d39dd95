"""Export of the release digest as a single Markdown file.

Lines are computed and formatted in Spark. Only the few dozen final lines are collected to the driver.
"""

from dataclasses import dataclass
from datetime import date
from functools import reduce
from itertools import groupby

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from launchboard import schemas
from launchboard.functions.display import (
    MISSING_VALUE_TEXT,
    format_value,
    format_columns,
    format_value_or_null,
)
from launchboard.operators import briefing
from launchboard.storage.files import write_text
from launchboard.storage.scratch import checkpointed

# Section headings, in display order.
COVERAGE = "Coverage"
NEAR_TERM = "Near-Term Snapshot"
WINDOWS = "Release Window Summary"
UPCOMING = "Upcoming Releases in Next 90 Days"
RECENT = "Recent Release Highlights"
PLATFORM_MIX = "Upcoming Platform Mix (Next 90 Days)"
GENRE_MIX = "Upcoming Genre Mix (Next 90 Days)"
TABLE_SECTIONS = (WINDOWS, UPCOMING, RECENT, PLATFORM_MIX, GENRE_MIX)
SECTIONS = (COVERAGE, NEAR_TERM, *TABLE_SECTIONS)

EMPTY_TABLE = "_No rows available._"
DEFAULT_SOURCE = "[the catalog service](https://catalog.example/)"
NOTES = (
    "- `added` is the number of users who put a title on their list.",
    "- A rating of 0 means that nobody has rated the title yet; `avg_rating` leaves those out.",
    "- Both ends of a range are included, and a release on the snapshot date counts as recent.",
    "- The CSV calendar of the same date lists every title, including those without a date.",
)


@dataclass(frozen=True)
class Digest:
    """Output path of a digest and its table body rows (``section``, ``row_no``, ``line``)."""

    path: str
    table_rows: DataFrame


def export_digest(
    calendar: DataFrame,
    top_titles: DataFrame,
    reports_dir: str,
    as_of: date,
    source: str = DEFAULT_SOURCE,
) -> Digest:
    """Write the digest to a date-stamped path, overwriting any existing digest for that date."""
    path = f"{reports_dir}/release_digest_{as_of}.md"
    lines = checkpointed(build_digest_lines(calendar, top_titles))
    write_text(calendar.sparkSession, path, _render_markdown(lines.collect(), source))
    return Digest(
        path, lines.filter(F.col("section").isin(*TABLE_SECTIONS)).drop("header")
    )


def build_digest_lines(calendar: DataFrame, top_titles: DataFrame) -> DataFrame:
    """Build each ``line`` with its ``section``, ``row_no`` and, for table rows, ``header``."""
    placeholders = calendar.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(TABLE_SECTIONS))).alias("section"),
        F.lit(1).alias("row_no"),
        F.lit(EMPTY_TABLE).alias("line"),
    )
    line_dfs = [
        _build_summary_lines(briefing.build_summary_with_headline(calendar)),
        _build_highlight_lines(briefing.build_highlight_cells(top_titles)),
        _build_mix_lines(briefing.compute_upcoming_mixes(calendar)),
        placeholders,
    ]
    lines = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), line_dfs
    )
    return (
        lines.withColumn(
            "table_size", F.count("header").over(Window.partitionBy("section"))
        )
        .filter(F.isnotnull("header") | (F.col("table_size") == 0))
        .drop("table_size")
    )


def _markdown_row(cells: Column) -> Column:
    return F.concat(F.lit("| "), F.array_join(cells, " | "), F.lit(" |"))


def _line_struct(
    section: Column, row_no: Column, line: Column, header: Column
) -> Column:
    return F.struct(
        section.alias("section"),
        row_no.alias("row_no"),
        line.alias("line"),
        header.alias("header"),
    )


def _build_summary_lines(summary: DataFrame) -> DataFrame:
    """Build the window summary lines, emitting the headline bullets once with the first row."""
    summary = summary.withColumnRenamed("window_name", "window")
    display_columns = summary.drop("window_no", "headline").columns
    table_row = _markdown_row(F.array(*format_columns(summary, *display_columns)))
    summary_line = _line_struct(
        F.lit(WINDOWS), F.col("window_no"), table_row, F.lit(display_columns)
    )
    rows = summary.select(summary_line.alias("own"), "headline.*")
    bullets = F.when(
        F.col("own.row_no") == 1, _headline_bullets(rows.drop("own"))
    ).otherwise(F.array())
    return rows.select(F.inline(F.concat(F.array("own"), bullets)))


def _build_mix_lines(mixes: DataFrame) -> DataFrame:
    section = F.when(F.col("kind") == "platform", PLATFORM_MIX).otherwise(GENRE_MIX)
    table_row = _markdown_row(F.array(*format_columns(mixes, "name", "titles")))
    line = _line_struct(
        section, F.col("place"), table_row, F.array("kind", F.lit("titles"))
    )
    return mixes.select(line.alias("own")).select("own.*")


def _build_highlight_lines(cells: DataFrame) -> DataFrame:
    sorted_cells = F.sort_array(
        F.collect_list(F.struct("column_no", "column_name", "cell"))
    )
    return (
        cells.groupBy("table_name", "row_no")
        .agg(sorted_cells.alias("cells"))
        .select(
            F.when(F.col("table_name") == "recent", RECENT)
            .otherwise(UPCOMING)
            .alias("section"),
            "row_no",
            _markdown_row(F.col("cells.cell")).alias("line"),
            F.col("cells.column_name").alias("header"),
        )
    )


def _headline_bullets(headline: DataFrame) -> Column:
    formatted = dict(
        zip(headline.columns, format_columns(headline, *headline.columns), strict=True)
    )

    def format_title(
        count_col: str, name_col: str, label: str, measure_col: str
    ) -> Column:
        measure_text = F.concat(
            F.lit(f"{label} "), format_value_or_null(measure_col, schemas.DOUBLE)
        )
        title_text = F.format_string(
            "%s (%s)", formatted[name_col], format_value(measure_text, schemas.STRING)
        )
        return F.when(F.col(count_col) > 0, title_text).otherwise(MISSING_VALUE_TEXT)

    formatted["best_recent"] = format_title(
        "last_90", "best_recent_name", "rating", "best_recent_rating"
    )
    formatted["most_awaited"] = format_title(
        "next_90", "most_awaited_name", "added", "most_awaited_added"
    )
    bullet_templates = {
        COVERAGE: [
            ("As of **%s**", "snapshot_date"),
            ("Released from **%s** to **%s**", "recent_start", "snapshot_date"),
            ("Due from **%s** to **%s**", "upcoming_start", "upcoming_end"),
        ],
        NEAR_TERM: [
            ("Titles on the calendar: %s", "titles"),
            ("Released in the last 30 days: %s", "last_30"),
            (
                "Released in the last 90 days: %s, of which rated: %s",
                "last_90",
                "rated_last_90",
            ),
            ("Due in the next 30 days: %s", "next_30"),
            ("Due in the next 90 days: %s", "next_90"),
            ("Best rated of the last 90 days: %s", "best_recent"),
            ("Most awaited of the next 90 days: %s", "most_awaited"),
        ],
    }
    bullet_lines = [
        _line_struct(
            F.lit(section),
            F.lit(row_no),
            F.format_string(f"- {template}", *(formatted[name] for name in names)),
            F.lit(None).cast("array<string>"),
        )
        for section, entries in bullet_templates.items()
        for row_no, (template, *names) in enumerate(entries, start=1)
    ]
    return F.array(*bullet_lines)


def _render_markdown(lines: list[Row], source: str) -> str:
    blocks = ["# Release Digest", f"Source: {source}"]
    sorted_lines = sorted(
        lines, key=lambda row: (SECTIONS.index(row.section), row.row_no)
    )
    for (section, header), rows in groupby(
        sorted_lines, key=lambda row: (row.section, row.header)
    ):
        header_lines = (
            [f"| {' | '.join(header)} |", "| --- " * len(header) + "|"]
            if header
            else []
        )
        blocks += [
            f"## {section}",
            "\n".join(header_lines + [row.line for row in rows]),
        ]
    blocks += ["## Notes", "\n".join(NOTES)]
    return "\n\n".join(blocks) + "\n"
