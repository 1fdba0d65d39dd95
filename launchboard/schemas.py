"""Explicit schemas for the input tables and data marts. Schema inference is never used."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampNTZType()


def struct_of(*parts: StructType, **fields: DataType) -> StructType:
    """Build a schema from the fields of ``parts`` followed by ``fields``, all nullable."""
    base_fields = [field for part in parts for field in part.fields]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in fields.items()]
    )


_TAG_STRUCT = struct_of(id=LONG, name=STRING, slug=STRING)
_WINDOW_FIELDS = struct_of(
    snapshot_date=DATE, window_start_date=DATE, window_end_date=DATE
)
_MEASURE_FIELDS = struct_of(rating=DOUBLE, ratings_count=INT, metacritic=INT, added=INT)
_TIMING_FIELDS = struct_of(
    released=DATE, release_month=DATE, release_bucket=STRING, days_from_snapshot=LONG
)
_LINEUP_FIELDS = struct_of(
    primary_platform=STRING, platform_names=STRING, genre_names=STRING
)

WINDOW_COLUMNS = tuple(_WINDOW_FIELDS.names)
MEASURE_COLUMNS = tuple(_MEASURE_FIELDS.names)

GAME_SNAPSHOTS = struct_of(
    _WINDOW_FIELDS,
    struct_of(run_id=STRING, segment=STRING, page_number=INT, game_id=LONG),
    struct_of(slug=STRING, name=STRING, released=DATE, tba=BOOLEAN, updated_at=STRING),
    _MEASURE_FIELDS,
    platforms_json=STRING,
    genres_json=STRING,
    stores_json=STRING,
    esrb_rating_json=STRING,
    background_image_url=STRING,
)

INGESTION_RUNS = struct_of(
    run_id=STRING,
    snapshot_date=DATE,
    started_at=TIMESTAMP,
    completed_at=TIMESTAMP,
    status=STRING,
    window_start_date=DATE,
    window_end_date=DATE,
    pages_fetched=INT,
    segments_fetched=INT,
    rows_loaded=INT,
    error_message=STRING,
)

RUN_EVENTS = struct_of(struct_of(event_id=LONG, received_at=TIMESTAMP), INGESTION_RUNS)

API_PAGES = struct_of(
    run_id=STRING,
    snapshot_date=DATE,
    segment=STRING,
    page_number=INT,
    attempt=INT,
    fetched_at=TIMESTAMP,
    http_status=INT,
    body=STRING,
)

TITLE_CATALOG = struct_of(
    struct_of(game_id=LONG, slug=STRING, name=STRING),
    struct_of(released=STRING, tba=BOOLEAN, updated=TIMESTAMP),
    _MEASURE_FIELDS,
    platforms=ArrayType(struct_of(platform=_TAG_STRUCT, released_at=STRING)),
    genres=ArrayType(_TAG_STRUCT),
    stores=ArrayType(struct_of(store=_TAG_STRUCT)),
    esrb_rating=_TAG_STRUCT,
    background_image=STRING,
)

TITLE_UPDATES = struct_of(
    struct_of(update_id=LONG, received_at=TIMESTAMP), TITLE_CATALOG
)

FETCH_ATTEMPTS = struct_of(
    struct_of(
        snapshot_date=DATE,
        run_id=STRING,
        segment=STRING,
        first_date=DATE,
        last_date=DATE,
    ),
    struct_of(
        page_number=INT, attempt=INT, fetched_at=TIMESTAMP, waited_seconds=DOUBLE
    ),
    http_status=INT,
    cause=STRING,
    result_count=INT,
    outcome=STRING,
)

INPUT_TABLES = {
    "game_snapshots": GAME_SNAPSHOTS,
    "ingestion_runs": INGESTION_RUNS,
    "run_events": RUN_EVENTS,
    "api_pages": API_PAGES,
    "title_catalog": TITLE_CATALOG,
    "title_updates": TITLE_UPDATES,
}

# Ledger and catalog rows store the ID of the change that wrote them, to break ties in later upserts.
STORED_LEDGER = struct_of(INGESTION_RUNS, event_id=LONG)
STORED_CATALOG = struct_of(TITLE_CATALOG, update_id=LONG, action=STRING)

RELEASE_CALENDAR = struct_of(
    _WINDOW_FIELDS,
    struct_of(game_id=LONG, slug=STRING, game_name=STRING, source_url=STRING),
    _TIMING_FIELDS,
    _LINEUP_FIELDS,
    _MEASURE_FIELDS,
    esrb_rating_name=STRING,
    background_image_url=STRING,
)

TOP_TITLES = struct_of(
    title_group=STRING,
    rank_in_group=LONG,
    snapshot_date=DATE,
    game_id=LONG,
    game_name=STRING,
    released=DATE,
    days_from_snapshot=LONG,
    primary_platform=STRING,
    genre_names=STRING,
    rating=DOUBLE,
    metacritic=INT,
    added=INT,
    source_url=STRING,
)

CALENDAR_HISTORY = struct_of(
    struct_of(snapshot_date=DATE, game_id=LONG, game_name=STRING),
    _TIMING_FIELDS,
    _LINEUP_FIELDS,
    _MEASURE_FIELDS,
)

TITLE_VERSIONS = struct_of(
    game_id=LONG,
    version_no=INT,
    valid_from=DATE,
    valid_to=DATE,
    snapshots=INT,
    game_name=STRING,
    released=DATE,
    is_tba=BOOLEAN,
    platform_names=STRING,
)

CALENDAR_CSV = struct_of(
    _WINDOW_FIELDS,
    struct_of(game_id=LONG, game_name=STRING),
    struct_of(release_bucket=STRING, released=DATE, days_from_snapshot=LONG),
    _LINEUP_FIELDS,
    _MEASURE_FIELDS,
    source_url=STRING,
)
