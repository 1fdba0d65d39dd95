-- Relations that several queries build on. Those that a query does not use are never computed.
WITH RECURSIVE
history AS (
    SELECT
        *,
        name AS game_name,
        'https://catalog.example/games/' || slug AS source_url,
        coalesce(tba, false) AS is_tba,
        CASE WHEN regexp_full_match(updated_at, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d') AND updated_at >= '0001'
            THEN try_strptime(updated_at, '%Y-%m-%dT%H:%M:%S') END AS updated_time,
        date_trunc('month', released)::DATE AS release_month,
        CASE WHEN released IS NULL THEN 'tba' WHEN released > snapshot_date THEN 'upcoming' ELSE 'recent' END
            AS release_bucket,
        (released - snapshot_date)::BIGINT AS days_from_snapshot,
        CASE WHEN NOT isnan(rating) THEN rating END AS known_rating,
        CASE WHEN rating > 0 AND NOT isnan(rating) THEN rating END AS positive_rating,
        try_cast(platforms_json AS JSON) AS platform_list,
        try_cast(genres_json AS JSON) AS genre_list,
        try_cast(stores_json AS JSON) AS store_list,
        nullif(try_cast(esrb_rating_json AS JSON) ->> '$.name', '') AS esrb_rating_name
    FROM game_snapshots
),
tagged AS (
    SELECT
        *,
        list_sort(list_distinct([n FOR n IN coalesce(platform_list ->> '$[*].platform.name', []) IF n <> '']))
            AS platforms,
        list_sort(list_distinct([n FOR n IN coalesce(genre_list ->> '$[*].name', []) IF n <> '']))
            AS genres,
        list_sort(list_distinct([n FOR n IN coalesce(store_list ->> '$[*].store.name', []) IF n <> '']))
            AS stores
    FROM history
),
titles AS (
    SELECT
        *,
        coalesce(platforms[1], 'Unknown') AS primary_platform,
        nullif(array_to_string(platforms, ', '), '') AS platform_names,
        nullif(array_to_string(genres, ', '), '') AS genre_names
    FROM tagged
),
current_titles AS (
    SELECT * FROM titles WHERE snapshot_date = (SELECT max(snapshot_date) FROM game_snapshots)
),
last_seen_titles AS (
    SELECT * FROM titles QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY game_id)
),
stored_dates AS (
    SELECT
        snapshot_date,
        row_number() OVER by_date AS date_no,
        lag(snapshot_date) OVER by_date AS previous_date,
        lead(snapshot_date) OVER by_date AS next_date
    FROM (SELECT DISTINCT snapshot_date FROM game_snapshots)
    WINDOW by_date AS (ORDER BY snapshot_date)
),

-- Tags, one row per list element.
tag_elements AS (
    SELECT snapshot_date, game_id, 'platform' AS kind, e -> '$.platform' AS tag, e ->> '$.released_at' AS day_text
    FROM (SELECT snapshot_date, game_id, unnest(platform_list -> '$[*]') AS e FROM history)
    UNION ALL
    SELECT snapshot_date, game_id, 'genre', unnest(genre_list -> '$[*]'), NULL FROM history
    UNION ALL
    SELECT snapshot_date, game_id, 'store', unnest(store_list -> '$[*].store'), NULL FROM history
    UNION ALL
    SELECT snapshot_date, game_id, 'age_rating', try_cast(esrb_rating_json AS JSON), NULL FROM history
),
tags AS (
    SELECT
        snapshot_date, game_id, kind, day_text,
        CASE WHEN regexp_full_match(tag ->> '$.id', '[+-]?\d+') THEN try_cast(tag ->> '$.id' AS BIGINT) END
            AS tag_id,
        nullif(tag ->> '$.slug', '') AS tag_slug,
        tag ->> '$.name' AS tag_name,
        CASE WHEN regexp_full_match(day_text, '\d{4}-\d\d-\d\d') AND day_text >= '0001'
            THEN try_cast(day_text AS DATE) END AS released_at
    FROM tag_elements
),
current_tags AS (
    SELECT * FROM tags
    WHERE tag_name <> '' AND snapshot_date = (SELECT max(snapshot_date) FROM game_snapshots)
),

-- Rankings and release ranges, for every date.
ranked AS (
    SELECT
        *, 'recent_last_90_highest_rated' AS title_group,
        row_number() OVER (
            PARTITION BY snapshot_date
            ORDER BY known_rating DESC NULLS LAST, metacritic DESC NULLS LAST, released DESC, name NULLS LAST, game_id
        ) AS rank_in_group
    FROM titles WHERE days_from_snapshot BETWEEN -90 AND 0
    UNION ALL
    SELECT
        *, 'upcoming_next_90_most_added',
        row_number() OVER (
            PARTITION BY snapshot_date
            ORDER BY added DESC NULLS LAST, known_rating DESC NULLS LAST, released, name NULLS LAST, game_id
        )
    FROM titles WHERE days_from_snapshot BETWEEN 1 AND 90
),
current_ranked AS (
    SELECT * FROM ranked WHERE snapshot_date = (SELECT max(snapshot_date) FROM game_snapshots)
),
release_ranges (window_no, window_name, first_day, last_day) AS (
    VALUES
        (1, 'Last 30 days', -30, 0),
        (2, 'Last 90 days', -90, 0),
        (3, 'Next 30 days', 1, 30),
        (4, 'Next 90 days', 1, 90),
        (5, 'Days 91-365 ahead', 91, 365)
),
range_members AS (
    SELECT
        *,
        row_number() OVER (
            PARTITION BY snapshot_date, window_no
            ORDER BY
                CASE WHEN first_day > 0 THEN added END DESC NULLS LAST,
                known_rating DESC NULLS LAST,
                CASE WHEN first_day > 0 THEN released END,
                released DESC,
                name NULLS LAST,
                game_id
        ) = 1 AS is_standout
    FROM history JOIN release_ranges ON days_from_snapshot BETWEEN first_day AND last_day
),

-- The catalog and its edits.
catalog AS (
    SELECT
        *,
        CASE WHEN regexp_full_match(released, '\d{4}-\d\d-\d\d') AND released >= '0001'
            THEN try_cast(released AS DATE) END AS release_date
    FROM title_catalog
),
catalog_window AS (
    SELECT
        *,
        CASE WHEN days_from_snapshot > 0 THEN 'upcoming' ELSE 'recent' END AS segment,
        row_number() OVER (PARTITION BY days_from_snapshot > 0 ORDER BY abs(days_from_snapshot), game_id) AS place
    FROM (
        SELECT *, DATE '2024-03-04' AS snapshot_date, (release_date - DATE '2024-03-04')::BIGINT AS days_from_snapshot
        FROM catalog
    )
    WHERE abs(days_from_snapshot) <= 365
),
edits AS (
    SELECT DISTINCT
        update_id, game_id, updated, added,
        CASE WHEN regexp_full_match(released, '\d{4}-\d\d-\d\d') AND released >= '0001'
            THEN try_cast(released AS DATE) END AS release_date
    FROM title_updates
),
newest_runs AS (
    SELECT * EXCLUDE (event_id, received_at)
    FROM (SELECT * FROM ingestion_runs UNION ALL BY NAME SELECT * FROM run_events)
    QUALIFY row_number() OVER (
        PARTITION BY run_id ORDER BY coalesce(completed_at, started_at) DESC, event_id DESC NULLS LAST
    ) = 1
),

-- Landed pages, walked one page at a time.
readable_responses AS (
    SELECT DISTINCT snapshot_date, run_id, segment, page_number, attempt, try_cast(body AS JSON) AS content
    FROM api_pages
    WHERE http_status = 200 AND json_type(try_cast(body AS JSON)) = 'OBJECT'
),
usable_pages AS (
    SELECT
        * EXCLUDE (content),
        len(content -> '$.results[*]') AS result_count,
        coalesce((content ->> '$.next') <> '', false) AS has_next
    FROM readable_responses
    WHERE attempt BETWEEN 1 AND 3
    QUALIFY attempt = min(attempt) OVER (PARTITION BY snapshot_date, run_id, segment, page_number)
),
landed_pages AS (
    SELECT
        *,
        CASE WHEN attempt IS NULL THEN 'failed' WHEN result_count = 0 THEN 'empty'
            WHEN has_next THEN 'more' ELSE 'last' END AS outcome
    FROM (SELECT DISTINCT snapshot_date, run_id, segment, page_number FROM api_pages)
    LEFT JOIN usable_pages USING (snapshot_date, run_id, segment, page_number)
),
walk AS (
    SELECT DISTINCT snapshot_date, run_id, segment, 1 AS page_number FROM api_pages
    UNION ALL
    SELECT snapshot_date, run_id, segment, page_number + 1
    FROM walk JOIN landed_pages USING (snapshot_date, run_id, segment, page_number)
    WHERE outcome = 'more'
),
reached_pages AS (
    SELECT * REPLACE (coalesce(outcome, 'missing') AS outcome)
    FROM walk LEFT JOIN landed_pages USING (snapshot_date, run_id, segment, page_number)
),
landed_results AS (
    SELECT
        * EXCLUDE (content),
        unnest(content -> '$.results[*]') AS result,
        generate_subscripts(content -> '$.results[*]', 1)::INT AS result_no
    FROM readable_responses
),
number_pattern AS (SELECT '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?' AS number),
shaped_results AS (
    SELECT
        snapshot_date,
        snapshot_date - 365 AS window_start_date,
        snapshot_date + 365 AS window_end_date,
        run_id, segment, page_number, attempt, result_no,
        CASE WHEN regexp_full_match(result ->> '$.id', '[+-]?\d+') THEN try_cast(result ->> '$.id' AS BIGINT) END
            AS game_id,
        result ->> '$.slug' AS slug,
        CASE WHEN json_exists(result, '$.name') THEN result ->> '$.name' ELSE 'Unknown title' END AS name,
        CASE WHEN regexp_full_match(result ->> '$.released', '\d{4}-\d\d-\d\d') AND (result ->> '$.released') >= '0001'
            THEN try_cast(result ->> '$.released' AS DATE) END AS released,
        coalesce(try_cast(result ->> '$.tba' AS BOOLEAN), false) AS tba,
        result ->> '$.updated' AS updated_at,
        try_cast(result ->> '$.rating' AS DOUBLE) AS rating,
        try_cast(trunc(try_cast(result ->> '$.ratings_count' AS DOUBLE)) AS INT) AS ratings_count,
        try_cast(trunc(try_cast(result ->> '$.metacritic' AS DOUBLE)) AS INT) AS metacritic,
        try_cast(trunc(try_cast(result ->> '$.added' AS DOUBLE)) AS INT) AS added,
        coalesce(json_normalize(result ->> '$.platforms')::VARCHAR, '[]') AS platforms_json,
        coalesce(json_normalize(result ->> '$.genres')::VARCHAR, '[]') AS genres_json,
        coalesce(json_normalize(result ->> '$.stores')::VARCHAR, '[]') AS stores_json,
        json_normalize(result ->> '$.esrb_rating')::VARCHAR AS esrb_rating_json,
        result ->> '$.background_image' AS background_image_url,
        CASE
            WHEN game_id IS NULL THEN 'id'
            WHEN (result ->> '$.released') <> '' AND released IS NULL THEN 'released'
            WHEN NOT regexp_full_match(result ->> '$.rating', number) THEN 'rating'
            WHEN NOT regexp_full_match(result ->> '$.ratings_count', number) THEN 'ratings_count'
            WHEN NOT regexp_full_match(result ->> '$.metacritic', number) THEN 'metacritic'
            WHEN NOT regexp_full_match(result ->> '$.added', number) THEN 'added'
        END AS fault,
        result ->> ('$.' || fault) AS bad_value
    FROM landed_results, number_pattern
),
kept_results AS (
    SELECT * FROM shaped_results
    SEMI JOIN reached_pages USING (snapshot_date, run_id, segment, page_number, attempt)
),
run_verdicts AS (
    SELECT
        *,
        CASE WHEN has_failed_page THEN 'fetch' WHEN faults > 0 THEN 'record'
            WHEN results IS NULL THEN 'empty' WHEN most_listings > 1 THEN 'duplicate' END AS failure
    FROM (
        SELECT snapshot_date, run_id, bool_or(outcome = 'failed') AS has_failed_page
        FROM reached_pages GROUP BY ALL
    )
    LEFT JOIN (
        SELECT
            snapshot_date, run_id,
            count(*) AS results, count(fault) AS faults, max(listings) AS most_listings,
            count(DISTINCT (segment, page_number)) AS pages, count(DISTINCT segment) AS segments
        FROM (
            SELECT *, count(*) FILTER (fault IS NULL) OVER (PARTITION BY snapshot_date, game_id) AS listings
            FROM kept_results
        )
        GROUP BY ALL
    ) USING (snapshot_date, run_id)
),
loaded_rows AS (
    SELECT * EXCLUDE (attempt, result_no, fault, bad_value)
    FROM kept_results
    SEMI JOIN (SELECT * FROM run_verdicts WHERE failure IS NULL) USING (snapshot_date, run_id)
)
