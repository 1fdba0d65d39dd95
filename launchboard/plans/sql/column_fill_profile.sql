WITH counts AS (
    SELECT
        snapshot_date, release_bucket, count(*) AS titles,
        count(COLUMNS([
            'slug', 'name', 'released', 'tba', 'updated_at', 'rating', 'ratings_count', 'metacritic', 'added',
            'platforms_json', 'genres_json', 'stores_json', 'esrb_rating_json', 'background_image_url'
        ]))
    FROM history GROUP BY snapshot_date, release_bucket
)
SELECT snapshot_date, release_bucket, column_name, titles, filled, filled = 0 AS all_null
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (snapshot_date, release_bucket, titles)) INTO NAME column_name VALUE filled)
