SELECT * FROM game_snapshots ANTI JOIN loaded_rows USING (snapshot_date)
UNION ALL BY NAME
SELECT * FROM loaded_rows
