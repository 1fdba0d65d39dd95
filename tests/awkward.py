"""Edge-case input tables with many ties, gaps and malformed values. All corruption is synthetic."""

import json
import random
from datetime import datetime, timedelta

from tests.rows import NOON, date_at_offset, make_api_page, run, make_tag, title

SAMPLE_NAMES = [
    None,
    "",
    " pad ",
    "Zed",
    "alpha",
    "Éclair",
    "😀",
    "￮",
    'a,"b"|c',
    "two\nlines",
    "NULL",
]
SAMPLE_RATINGS = [None, float("nan"), 0.0, 0.0, 2.675, 3.999, 4.5, 4.5, 5.0, 1.125]
SAMPLE_COUNTS = [None, 0, 0, 7, 7, 1320, -5, 2_147_483_647]
DATE_STRINGS = [
    None,
    "",
    "2025",
    "2024-02-30",
    " 2024-03-01",
    "2024-03-01\n",
    "2024-3-1",
    "soon",
]
TIMESTAMP_STRINGS = [
    None,
    "",
    "unknown",
    "2024-01-05",
    "2024-01-05 10:00:00",
    "2024-02-30T25:10:00",
]
MALFORMED_JSON_ARRAYS = [
    None,
    "",
    "[]",
    "null",
    "[",
    '{"name": "object"}',
    '[{"name": "x"}] junk',
    '"[]"',
]
SNAPSHOT_OFFSETS = [-63, -35, -28, -8, -7, -2, -1]
# This local time does not exist in the test session's time zone (daylight saving gap).
DST_GAP_TIMESTAMP = datetime(2023, 3, 12, 2, 30)


def generate_edge_case_tables(seed: int = 11) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    events = [_random_run_event(rng, event_id) for event_id in range(120)]
    updates = [_random_game_update(rng, update_id) for update_id in range(300)]
    return {
        "game_snapshots": [
            row
            for game_id in range(150)
            for row in _random_game_snapshots(rng, game_id)
        ],
        "ingestion_runs": [
            _random_run(rng, f"run-{run_index}") for run_index in range(30)
        ],
        "run_events": events + events[:15],
        "api_pages": _random_api_pages(rng),
        "title_catalog": [
            _random_game_record(rng, game_id) for game_id in range(10, 400)
        ],
        "title_updates": updates + updates[:30],
    }


def _random_tag(rng: random.Random, names: list[str]):
    valid_tag = make_tag(rng.choice(names))
    overrides = [{"id": value} for value in (str(valid_tag["id"]), 1.5, 7)]
    overrides += [{"slug": ""}, {"name": ""}, {"name": None}]
    return valid_tag | rng.choice([{}] * 12 + overrides)


def _random_json_array(
    rng: random.Random, wrapper_key: str | None, names: list[str]
) -> str | None:
    def random_element():
        if rng.random() < 0.1:
            return rng.choice([None, 3, "text", [], {}, {wrapper_key or "name": None}])
        if wrapper_key is None:
            return _random_tag(rng, names)
        released_at = rng.choice(
            DATE_STRINGS + [str(date_at_offset(offset)) for offset in range(0, 48, 3)]
        )
        return {
            "extra": {"name": "decoy"},
            wrapper_key: _random_tag(rng, names),
            "released_at": released_at,
        }

    if rng.random() < 0.15:
        return rng.choice(MALFORMED_JSON_ARRAYS)
    return json.dumps(
        [random_element() for _ in range(rng.choice([1, 1, 2, 2, 3, 4, 30]))]
    )


def _random_payload(rng: random.Random) -> dict:
    past_offsets = [-367, -366, -92, -91, -32, -31, -8, -2, -1, -1]
    future_offsets = [6, 7, 29, 30, 89, 90, 365]
    offset = rng.choice([None, *past_offsets, 0, 0, *future_offsets])
    genre_names = ["Cozy", "cozy", "Hack, Slash", "\tSlash ", " ", ",", *"ABCDEFG"]
    return {
        "run_id": f"run-{rng.randrange(20, 34)}",
        "segment": rng.choice(["recent", "upcoming", "upcoming", "Recent "]),
        "page_number": rng.choice([None, 1, 2]),
        "slug": rng.choice([None, "", "stand-in", f"slug-{rng.randrange(60)}"]),
        "name": rng.choice(SAMPLE_NAMES),
        "released": None if offset is None else date_at_offset(offset),
        "tba": rng.choice([None, False, True]),
        "updated_at": rng.choice(
            [*TIMESTAMP_STRINGS, "2024-01-05T00:00:00", DST_GAP_TIMESTAMP.isoformat()]
        ),
        "rating": rng.choice(SAMPLE_RATINGS),
        "ratings_count": rng.choice(SAMPLE_COUNTS),
        "metacritic": rng.choice([None, 0, 70, 70, 85]),
        "added": rng.choice(SAMPLE_COUNTS),
        "platforms_json": _random_json_array(
            rng, "platform", ["Deck", "deck", "Deck ", "Unknown", "*", "Ørn"]
        ),
        "genres_json": _random_json_array(rng, None, genre_names),
        "stores_json": _random_json_array(rng, "store", ["Kiosk", "Depot", "Cozy"]),
        "esrb_rating_json": rng.choice(
            [None, "{", "[]", json.dumps(_random_tag(rng, ["12+", "All"]))]
        ),
        "background_image_url": rng.choice(
            [None, "", "slug-1", f"image-{rng.randrange(60)}"]
        ),
    }


def _random_game_snapshots(rng: random.Random, game_id: int) -> list[dict]:
    rows, payload = [], _random_payload(rng)
    for offset in SNAPSHOT_OFFSETS:
        payload |= {
            name: value
            for name, value in _random_payload(rng).items()
            if rng.random() < 0.1
        }
        if rng.random() < 0.8:
            rows.append(title(game_id, on=date_at_offset(offset), **payload))
    return rows


def _random_run(rng: random.Random, run_id: str) -> dict:
    started_at = rng.choice([NOON, NOON + timedelta(minutes=30), DST_GAP_TIMESTAMP])
    duration_seconds = rng.choice([None, -5, 0, 0.25, 61.5, 1800, 1800.5, 4000])
    return run(
        run_id,
        rng.choice(
            ["running", "running", "succeeded", "succeeded", "failed", "Succeeded"]
        ),
        snapshot_date=date_at_offset(rng.choice([-6, -1, -1, 0])),
        started_at=started_at,
        completed_at=(
            None
            if duration_seconds is None
            else started_at + timedelta(seconds=duration_seconds)
        ),
        rows_loaded=rng.choice(SAMPLE_COUNTS),
        pages_fetched=rng.choice(SAMPLE_COUNTS),
        error_message=rng.choice([None, "", "b\nfirst", "b\nsecond", "a\r\n", "Z"]),
    )


def _random_run_event(rng: random.Random, event_id: int) -> dict:
    event_metadata = {
        "event_id": event_id,
        "received_at": NOON + timedelta(minutes=rng.randrange(55)),
    }
    return event_metadata | _random_run(rng, f"run-{rng.randrange(15, 45)}")


def _random_game_record(rng: random.Random, game_id: int) -> dict:
    dates = [
        str(date_at_offset(offset))
        for offset in (-366, -365, -3, -3, 0, 0, 1, 1, 2, 2, 365, 366)
    ]
    midnight = datetime(2024, 2, 26)
    return {
        "game_id": game_id,
        "name": rng.choice(SAMPLE_NAMES),
        "released": rng.choice(DATE_STRINGS + dates * 4),
        "updated": rng.choice([None, midnight, midnight - timedelta(microseconds=1)]),
        "rating": rng.choice(SAMPLE_RATINGS),
        "added": rng.choice(SAMPLE_COUNTS),
        "platforms": rng.choice(
            [None, [], [None, {"platform": make_tag("Deck"), "released_at": ""}]]
        ),
        "genres": rng.choice([None, [make_tag("Cozy")]]),
        "esrb_rating": rng.choice([None, make_tag("All")]),
    }


def _random_game_update(rng: random.Random, update_id: int) -> dict:
    record = _random_game_record(
        rng, rng.choice([12, rng.randrange(30), rng.randrange(30)])
    )
    updated = record["updated"] or NOON - timedelta(hours=12 * rng.randrange(90))
    return record | {"update_id": update_id, "received_at": NOON, "updated": updated}


def _random_api_pages(rng: random.Random) -> list[dict]:
    game_ids = iter(range(5_000_000_000, 6_000_000_000))

    def random_result():
        game_id = 42 if rng.random() < 0.02 else next(game_ids)
        valid_record = {
            "id": rng.choice([game_id, str(game_id)]),
            "name": rng.choice(SAMPLE_NAMES),
            "released": rng.choice([None, "", str(date_at_offset(5))]),
            "tba": rng.choice([None, True, False]),
            "rating": rng.choice([None, 4, 3.25, "4.10"]),
            "metacritic": rng.choice([None, 79.9, "80", -1.5]),
            "added": rng.choice([3, 1e3, 9e12]),
            "genres": rng.choice(
                [None, [], [{"slug": "é", "id": 1, "more": {"z": 1, "a": 0.5}}]]
            ),
            "Unknown.key": rng.choice([None, {}, [1], "1", 1, False]),
        }
        valid_record = {
            key: value
            for key, value in valid_record.items()
            if key == "id" or rng.random() < 0.8
        }
        invalid_fields = [
            {"id": 1.5},
            {"id": None},
            {"released": "2025"},
            {"added": "1,204", "rating": ""},
        ]
        invalid_records = [
            None,
            5,
            [],
            {},
            *(
                valid_record | fields
                for fields in [{"ratings_count": True}, *invalid_fields]
            ),
        ]
        return rng.choice(invalid_records) if rng.random() < 0.04 else valid_record

    def random_response_overrides() -> dict:
        bodies = [
            None,
            "",
            "[]",
            '{"next": "cut',
            "{} junk",
            "{}",
            '{"next": "x", "results": {}}',
        ]
        overrides = [{"body": body} for body in bodies] + [
            {"http_status": 502},
            {"http_status": None},
        ]
        return rng.choice(overrides) if rng.random() < 0.15 else {}

    rows = [
        make_api_page(
            f"landed-{run_index}",
            page_number,
            [random_result() for _ in range(rng.choice([0, 1, 1, 2, 2, 2, 3]))],
            more=rng.random() < 0.75,
            snapshot_date=date_at_offset([0, -1, -3][run_index % 3]),
            segment=segment,
            attempt=attempt,
            fetched_at=DST_GAP_TIMESTAMP + timedelta(minutes=rng.randrange(45)),
            **random_response_overrides(),
        )
        for run_index in range(45)
        for segment in rng.sample(
            ["recent", "upcoming", "other"], rng.choice([1, 2, 2])
        )
        for page_number in (0, 1, 2, 3, 4, 2_147_483_647)
        if rng.random() < (0.9 if 0 < page_number < 5 else 0.1)
        for attempt in rng.choice([[1]] * 12 + [[1, 2], [1, 2, 3], [3], [0, 4]])
    ]
    rows += rng.sample(rows, 40)
    rng.shuffle(rows)
    return rows
