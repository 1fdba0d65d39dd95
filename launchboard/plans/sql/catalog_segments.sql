SELECT
    snapshot_date, snapshot_date - 365 AS window_start_date, snapshot_date + 365 AS window_end_date,
    segment, game_id, name, release_date AS released, days_from_snapshot
FROM catalog_window
