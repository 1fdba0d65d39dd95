SELECT
    run_id, status, rows_loaded,
    coalesce(stored, 0) AS rows_stored,
    CASE
        WHEN status IS NULL THEN 'unrecorded'
        WHEN status <> 'succeeded' THEN if(stored > 0, 'stray_rows', 'not_loaded')
        WHEN stored IS NULL THEN 'replaced'
        WHEN rows_loaded IS DISTINCT FROM stored THEN 'miscounted'
        ELSE 'ok'
    END AS finding
FROM ingestion_runs
FULL JOIN (SELECT run_id, count(*) AS stored FROM game_snapshots GROUP BY ALL) USING (run_id)
