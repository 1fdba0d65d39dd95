WITH
snapshots AS (
    SELECT run_id, snapshot_date, window_start_date, window_end_date, segment, page_number, game_id, name
    FROM game_snapshots
),
runs AS (SELECT run_id, snapshot_date, window_start_date, window_end_date, started_at, status FROM ingestion_runs),
null_counts (relation, column_name, failures) AS (
    SELECT 'game_snapshots', * FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM snapshots) ON COLUMNS(*))
    UNION ALL
    SELECT 'ingestion_runs', * FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM runs) ON COLUMNS(*))
)
SELECT relation, 'not_null' AS rule, column_name, failures, failures AS rows_affected FROM null_counts
UNION ALL
SELECT 'ingestion_runs', 'unique', 'run_id', count(*), coalesce(sum(n), 0)::BIGINT
FROM (SELECT count(run_id) AS n FROM runs GROUP BY run_id HAVING n > 1)
UNION ALL
SELECT 'game_snapshots', 'accepted_values', 'segment', count(DISTINCT segment), count(*)
FROM snapshots WHERE segment NOT IN ('recent', 'upcoming')
UNION ALL
SELECT 'ingestion_runs', 'accepted_values', 'status', count(DISTINCT status), count(*)
FROM runs WHERE status NOT IN ('running', 'succeeded', 'failed')
UNION ALL
SELECT 'game_snapshots', 'relationships', 'run_id', count(run_id), count(run_id)
FROM snapshots ANTI JOIN runs USING (run_id)
