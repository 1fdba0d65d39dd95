SELECT
    snapshot_date, game_id, update_id,
    (epoch_us(updated) - epoch_us(updated_time)) // 1000000 AS seconds_behind,
    released IS DISTINCT FROM release_date AS release_differs
FROM history JOIN edits USING (game_id)
WHERE updated < snapshot_date::TIMESTAMP
QUALIFY row_number() OVER (PARTITION BY snapshot_date, game_id ORDER BY updated DESC, update_id DESC) = 1
    AND updated_time < updated
