SELECT
    update_id, game_id, updated,
    lag(release_date) OVER in_order AS old_released,
    release_date AS new_released,
    CASE WHEN old_released IS NULL THEN 'dated' WHEN release_date IS NULL THEN 'undated'
        WHEN release_date > old_released THEN 'delayed' ELSE 'advanced' END AS kind
FROM edits
WINDOW in_order AS (PARTITION BY game_id ORDER BY updated, update_id)
QUALIFY row_number() OVER in_order > 1 AND release_date IS DISTINCT FROM old_released
