SELECT * FROM game_snapshots QUALIFY snapshot_date = max(snapshot_date) OVER ()
