WITH
older AS (
    SELECT * REPLACE (next_date AS snapshot_date) FROM titles JOIN stored_dates USING (snapshot_date)
),
compared AS (
    SELECT
        snapshot_date, game_id,
        CASE WHEN a.run_id IS NULL THEN 'added' WHEN b.run_id IS NULL THEN 'removed' ELSE 'changed' END AS change,
        concat_ws(
            ',',
            if(a.slug IS DISTINCT FROM b.slug, 'slug', NULL),
            if(a.name IS DISTINCT FROM b.name, 'name', NULL),
            if(a.released IS DISTINCT FROM b.released, 'released', NULL),
            if(a.is_tba <> b.is_tba, 'tba', NULL),
            if(a.platforms <> b.platforms, 'platforms', NULL),
            if(a.genres <> b.genres, 'genres', NULL),
            if(a.stores <> b.stores, 'stores', NULL)
        ) AS fields
    FROM older AS a FULL JOIN titles AS b USING (snapshot_date, game_id)
)
SELECT snapshot_date, previous_date, game_id, change, if(change = 'changed', fields, NULL) AS changed_fields
FROM compared JOIN stored_dates USING (snapshot_date)
WHERE previous_date IS NOT NULL AND (change <> 'changed' OR fields <> '')
