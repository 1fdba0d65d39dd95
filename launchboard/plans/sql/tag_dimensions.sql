SELECT
    *,
    count(*) OVER (PARTITION BY kind, tag_id) AS names_for_id,
    row_number() OVER (PARTITION BY kind, tag_id ORDER BY titles DESC, tag_name) = 1 AS is_main
FROM (
    SELECT
        kind, tag_id, tag_name,
        count(DISTINCT game_id) AS titles, min(snapshot_date) AS first_seen, max(snapshot_date) AS last_seen
    FROM tags WHERE tag_id IS NOT NULL AND tag_name <> '' GROUP BY ALL
)
