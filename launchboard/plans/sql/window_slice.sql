SELECT window_name, game_id, game_name, released, days_from_snapshot, rating, added
FROM range_members
WHERE snapshot_date = (SELECT max(snapshot_date) FROM game_snapshots)
