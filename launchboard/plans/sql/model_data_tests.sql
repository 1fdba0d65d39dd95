WITH
games AS (
    SELECT
        snapshot_date, window_start_date, window_end_date, run_id, segment, page_number, game_id, game_name, is_tba,
        ifnull(COLUMNS('^(platforms|genres|stores)_json$'), '[]')
    FROM current_titles
),
runs AS (SELECT * EXCLUDE (completed_at, error_message) FROM ingestion_runs),
genre_bridge AS (
    SELECT snapshot_date, game_id, tag_id AS genre_id, tag_slug AS genre_slug, tag_name AS genre_name
    FROM current_tags WHERE kind = 'genre'
),
store_bridge AS (
    SELECT snapshot_date, game_id, tag_id AS store_id, tag_slug AS store_slug, tag_name AS store_name
    FROM current_tags WHERE kind = 'store'
),
cohorts AS (
    SELECT snapshot_date, window_start_date, window_end_date, game_id, game_name, is_tba, release_bucket
    FROM current_titles
),
by_platform AS (
    SELECT snapshot_date, game_id, primary_platform, platform_names FROM current_titles WHERE platforms <> []
),
by_genre AS (SELECT snapshot_date, game_id, genre_names FROM current_titles WHERE genres <> []),
null_counts (relation, column_name, failures) AS (
    SELECT 'base_games', * FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM games) ON COLUMNS(*))
    UNION ALL
    SELECT 'base_runs', * FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM runs) ON COLUMNS(*))
    UNION ALL
    SELECT 'genre_bridge', * FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM genre_bridge) ON COLUMNS(*))
    UNION ALL
    SELECT 'store_bridge', * FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM store_bridge) ON COLUMNS(*))
    UNION ALL
    SELECT 'release_cohorts', * FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM cohorts) ON COLUMNS(*))
    UNION ALL
    SELECT 'platform_summary', * FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM by_platform) ON COLUMNS(*))
    UNION ALL
    SELECT 'genre_summary', * FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM by_genre) ON COLUMNS(*))
)
SELECT relation, 'not_null' AS rule, column_name, failures FROM null_counts
UNION ALL
SELECT 'base_games', 'unique', 'game_id', count(*) FROM (SELECT 1 FROM games GROUP BY game_id HAVING count(game_id) > 1)
UNION ALL
SELECT 'base_runs', 'unique', 'run_id', count(*) FROM (SELECT 1 FROM runs GROUP BY run_id HAVING count(run_id) > 1)
UNION ALL
SELECT 'release_cohorts', 'unique', 'game_id', count(*) FROM (SELECT 1 FROM cohorts GROUP BY game_id HAVING count(game_id) > 1)
UNION ALL
SELECT 'platform_summary', 'unique', 'game_id', count(*) FROM (SELECT 1 FROM by_platform GROUP BY game_id HAVING count(game_id) > 1)
UNION ALL
SELECT 'genre_summary', 'unique', 'game_id', count(*) FROM (SELECT 1 FROM by_genre GROUP BY game_id HAVING count(game_id) > 1)
UNION ALL
SELECT 'base_games', 'accepted_values', 'segment', count(DISTINCT segment)
FROM games WHERE segment NOT IN ('recent', 'upcoming')
UNION ALL
SELECT 'base_runs', 'accepted_values', 'status', count(DISTINCT status)
FROM runs WHERE status NOT IN ('running', 'succeeded', 'failed')
UNION ALL
SELECT 'release_cohorts', 'accepted_values', 'release_bucket', count(DISTINCT release_bucket)
FROM cohorts WHERE release_bucket NOT IN ('recent', 'upcoming', 'tba')
UNION ALL
SELECT 'base_games', 'relationships', 'run_id', count(run_id) FROM games ANTI JOIN runs USING (run_id)
UNION ALL
SELECT 'genre_bridge', 'relationships', 'game_id', count(game_id) FROM genre_bridge ANTI JOIN games USING (game_id)
UNION ALL
SELECT 'store_bridge', 'relationships', 'game_id', count(game_id) FROM store_bridge ANTI JOIN games USING (game_id)
UNION ALL
SELECT 'release_cohorts', 'relationships', 'game_id', count(game_id) FROM cohorts ANTI JOIN games USING (game_id)
UNION ALL
SELECT 'platform_summary', 'relationships', 'game_id', count(game_id) FROM by_platform ANTI JOIN games USING (game_id)
UNION ALL
SELECT 'genre_summary', 'relationships', 'game_id', count(game_id) FROM by_genre ANTI JOIN games USING (game_id)
