"""Builders for small input tables. All titles, runs and links are synthetic test data."""

import json
import zlib
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from launchboard.schemas import INPUT_TABLES

AS_OF = date(2024, 3, 4)
NOON = datetime(2024, 3, 4, 12)


def date_at_offset(offset: int) -> date:
    return AS_OF + timedelta(offset)


def make_tag(name: str) -> dict:
    return {"id": zlib.crc32(name.encode()) % 1000, "name": name, "slug": name.lower()}


def make_platforms_json(*names: str) -> str:
    return json.dumps([{"platform": make_tag(name)} for name in names])


def make_genres_json(*names: str) -> str:
    return json.dumps([make_tag(name) for name in names])


def make_stores_json(*names: str) -> str:
    return json.dumps([{"store": make_tag(name)} for name in names])


def title(game_id: int, days: int | None = 0, on: date = AS_OF, **columns) -> dict:
    """Build a snapshot row dated ``on`` for a game released ``days`` days later."""
    return {
        "snapshot_date": on,
        "window_start_date": on - timedelta(365),
        "window_end_date": on + timedelta(365),
        "run_id": f"run-{on}",
        "segment": "recent",
        "page_number": 1,
        "game_id": game_id,
        "slug": f"title-{game_id}",
        "name": f"Title {game_id}",
        "released": None if days is None else on + timedelta(days),
    } | columns


def result(game_id, days: int = 0, **fields) -> dict:
    """Build a game record as returned by the API."""
    name_fields = {"slug": f"title-{game_id}", "name": f"Title {game_id}"}
    return {
        "id": game_id,
        **name_fields,
        "released": str(date_at_offset(days)),
    } | fields


def make_api_page(
    run_id: str, page_num: int, results: list, more: bool = False, **columns
) -> dict:
    """Build a raw API response row, in the ``recent`` segment by default."""
    next_url = "https://api.example/games?page=next" if more else None
    return {
        "run_id": run_id,
        "snapshot_date": AS_OF,
        "segment": "recent",
        "page_number": page_num,
        "attempt": 1,
        "fetched_at": NOON,
        "http_status": 200,
        "body": json.dumps({"next": next_url, "results": results}),
    } | columns


def run(run_id: str, status: str = "succeeded", **columns) -> dict:
    """Build an ``ingestion_runs`` row."""
    row = {
        "run_id": run_id,
        "snapshot_date": AS_OF,
        "started_at": NOON,
        "status": status,
    }
    return row | columns


def create_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(INPUT_TABLES[table_name]))


def create_input_df(
    spark: SparkSession, table_name: str, rows: list[dict]
) -> DataFrame:
    return spark.createDataFrame(
        create_arrow_table(table_name, rows), INPUT_TABLES[table_name]
    )


def snapshots(spark: SparkSession, *rows: dict) -> DataFrame:
    return create_input_df(spark, "game_snapshots", list(rows))


def create_api_pages_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return create_input_df(spark, "api_pages", list(rows))


def write_input_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables to ``data_dir`` and return its path. Omitted tables are empty."""
    data_dir.mkdir(exist_ok=True)
    for table_name in INPUT_TABLES:
        pq.write_table(
            create_arrow_table(table_name, tables.get(table_name, [])),
            data_dir / f"{table_name}.parquet",
        )
    return str(data_dir)


def values(df: DataFrame, *columns: str) -> list:
    """Collect the given columns in sorted order: scalars for a single column, otherwise tuples."""
    sorted_rows = df.select(*columns).orderBy(*columns).collect()
    return [row[0] if len(columns) == 1 else tuple(row) for row in sorted_rows]


def list_parquet_files(directory: str) -> set[Path]:
    """Return all Parquet files under a directory. Every write generates new file names."""
    return set(Path(directory).rglob("*.parquet"))
