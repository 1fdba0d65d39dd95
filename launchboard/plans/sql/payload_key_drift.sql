WITH
objects AS (
    SELECT snapshot_date, result, count(*) OVER (PARTITION BY snapshot_date) AS objects
    FROM landed_results WHERE json_type(result) = 'OBJECT'
),
entries AS (
    SELECT
        snapshot_date, objects,
        unnest(json_keys(result)) AS key_name,
        unnest(json_type(result, '$.*')) AS type_name
    FROM objects
),
counts AS (
    SELECT
        snapshot_date, key_name,
        CASE WHEN type_name = 'VARCHAR' THEN 'string'
            WHEN type_name IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number' ELSE lower(type_name) END AS json_type,
        count(*) AS records,
        count(*) / max(objects) AS share
    FROM entries GROUP BY ALL
)
SELECT
    *,
    min(snapshot_date) OVER (PARTITION BY key_name, json_type) AS first_seen,
    key_name IN (
        'id', 'slug', 'name', 'released', 'tba', 'updated', 'rating', 'ratings_count', 'metacritic', 'added',
        'platforms', 'genres', 'stores', 'esrb_rating', 'background_image'
    ) AS is_known
FROM counts
