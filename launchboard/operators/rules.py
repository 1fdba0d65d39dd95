"""Data-quality rule definitions for the raw tables and models."""

from launchboard.functions.dates import RELEASE_BUCKETS, SEGMENTS
from launchboard.functions.tags import TAG_LIST_COLUMNS
from launchboard.operators.ledger import COUNTERS, STATUSES
from launchboard.operators.models import TITLE_KEY
from launchboard.operators.quality import Rule, define_rules
from launchboard.operators.rankings import TITLE_GROUPS
from launchboard.schemas import WINDOW_COLUMNS

_LINEAGE_COLUMNS = (*WINDOW_COLUMNS, "run_id", "segment", "page_number")
_REQUIRED_RUN_COLUMNS = (*WINDOW_COLUMNS, "run_id", "started_at", "status")


def _bridge_rules(tag_type: str) -> list[Rule]:
    return define_rules(
        f"{tag_type}_bridge",
        not_null=[*TITLE_KEY, f"{tag_type}_id", f"{tag_type}_slug", f"{tag_type}_name"],
        relationships={"game_id": "base_games"},
    )


# Rules that a load must pass before it overwrites a snapshot date in the history.
LOAD_RULES = define_rules(
    "load", not_null=TITLE_KEY, non_empty=True, unique_key=TITLE_KEY
)

SOURCE_RULES = [
    *define_rules(
        "game_snapshots",
        not_null=[*_LINEAGE_COLUMNS, "game_id", "name"],
        accepted_values={"segment": SEGMENTS},
        relationships={"run_id": "ingestion_runs"},
    ),
    *define_rules(
        "ingestion_runs",
        not_null=_REQUIRED_RUN_COLUMNS,
        unique=["run_id"],
        accepted_values={"status": STATUSES},
    ),
]

# Non-blocking rules: failures are reported but do not prevent publishing.
MODEL_RULES = [
    *define_rules(
        "base_games",
        not_null=[
            *_LINEAGE_COLUMNS,
            "game_id",
            "game_name",
            "is_tba",
            *TAG_LIST_COLUMNS,
        ],
        unique=["game_id"],
        accepted_values={"segment": SEGMENTS},
        relationships={"run_id": "base_runs"},
    ),
    *_bridge_rules("genre"),
    *_bridge_rules("store"),
    *define_rules(
        "base_runs",
        not_null=[*_REQUIRED_RUN_COLUMNS, *COUNTERS],
        unique=["run_id"],
        accepted_values={"status": STATUSES},
    ),
    *define_rules(
        "release_cohorts",
        not_null=[*WINDOW_COLUMNS, "game_id", "game_name", "is_tba", "release_bucket"],
        unique=["game_id"],
        accepted_values={"release_bucket": RELEASE_BUCKETS},
        relationships={"game_id": "base_games"},
    ),
    *define_rules(
        "platform_summary",
        not_null=[*TITLE_KEY, "primary_platform", "platform_names"],
        unique=["game_id"],
        relationships={"game_id": "base_games"},
    ),
    *define_rules(
        "genre_summary",
        not_null=[*TITLE_KEY, "genre_names"],
        unique=["game_id"],
        relationships={"game_id": "base_games"},
    ),
]

# Blocking rules: any failure aborts the export.
QUALITY_GATE_RULES = [
    *define_rules(
        "release_calendar",
        not_null=[
            *WINDOW_COLUMNS,
            "game_id",
            "game_name",
            "release_bucket",
            "primary_platform",
        ],
        unique=["game_id"],
        accepted_values={"release_bucket": RELEASE_BUCKETS},
        relationships={"game_id": "release_cohorts"},
        non_empty=True,
        key_nulls=["game_id", "game_name", "release_bucket"],
    ),
    *define_rules(
        "top_titles",
        not_null=[
            "title_group",
            "rank_in_group",
            *TITLE_KEY,
            "game_name",
            "primary_platform",
        ],
        accepted_values={"title_group": TITLE_GROUPS},
        relationships={"game_id": "release_calendar"},
    ),
    *_bridge_rules("platform"),
]
