-- Only the rules that can fail are stated. The others follow from the tables' keys and the models' defaults.
WITH
snapshot_rows AS (
    SELECT 'game_snapshots' AS relation, run_id, segment, page_number FROM game_snapshots
    UNION ALL
    SELECT 'base_games', run_id, segment, page_number FROM current_titles
),
run_rows AS (SELECT unnest(['ingestion_runs', 'base_runs']) AS relation, * FROM ingestion_runs),
bridge_rows AS (SELECT kind || '_bridge' AS relation, * FROM current_tags WHERE kind IN ('genre', 'store')),
missing (relation, column_name) AS (
    SELECT relation, 'page_number' FROM snapshot_rows WHERE page_number IS NULL
    UNION ALL SELECT 'game_snapshots', 'name' FROM game_snapshots WHERE name IS NULL
    UNION ALL SELECT unnest(['base_games', 'release_cohorts']), 'game_name' FROM current_titles WHERE name IS NULL
    UNION ALL SELECT relation, 'window_start_date' FROM run_rows WHERE window_start_date IS NULL
    UNION ALL SELECT relation, 'window_end_date' FROM run_rows WHERE window_end_date IS NULL
    UNION ALL SELECT 'base_runs', 'pages_fetched' FROM ingestion_runs WHERE pages_fetched IS NULL
    UNION ALL SELECT 'base_runs', 'segments_fetched' FROM ingestion_runs WHERE segments_fetched IS NULL
    UNION ALL SELECT 'base_runs', 'rows_loaded' FROM ingestion_runs WHERE rows_loaded IS NULL
    UNION ALL SELECT relation, kind || '_id' FROM bridge_rows WHERE tag_id IS NULL
    UNION ALL SELECT relation, kind || '_slug' FROM bridge_rows WHERE tag_slug IS NULL
),
offences (relation, rule, column_name, bad_value) AS (
    SELECT relation, 'not_null', column_name, NULL FROM missing
    UNION ALL
    SELECT relation, 'accepted_values', 'segment', segment
    FROM snapshot_rows WHERE segment NOT IN ('recent', 'upcoming')
    UNION ALL
    SELECT relation, 'accepted_values', 'status', status
    FROM run_rows WHERE status NOT IN ('running', 'succeeded', 'failed')
    UNION ALL
    SELECT relation, 'relationships', 'run_id', run_id FROM snapshot_rows ANTI JOIN ingestion_runs USING (run_id)
)
SELECT *, count(*) AS rows_affected FROM offences GROUP BY ALL
