SELECT
    game_id, snapshot_date, previous_date,
    row_number() OVER (PARTITION BY game_id ORDER BY snapshot_date)::INT AS move_no,
    CASE WHEN old_released IS NULL THEN 'dated' WHEN released IS NULL THEN 'undated'
        WHEN released > old_released THEN 'delayed' ELSE 'advanced' END AS kind,
    old_released,
    released AS new_released,
    (released - old_released)::BIGINT AS days_moved,
    (old_released - snapshot_date)::BIGINT AS notice_days
FROM (
    SELECT *, lag(snapshot_date) OVER timeline AS previous_date, lag(released) OVER timeline AS old_released
    FROM game_snapshots
    WINDOW timeline AS (PARTITION BY game_id ORDER BY snapshot_date)
)
WHERE previous_date IS NOT NULL AND released IS DISTINCT FROM old_released
