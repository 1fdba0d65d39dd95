WITH
calendar AS (
    SELECT snapshot_date, window_start_date, window_end_date, game_id, game_name, release_bucket, primary_platform
    FROM current_titles
),
top AS (
    SELECT title_group, rank_in_group, snapshot_date, game_id, game_name, primary_platform
    FROM current_ranked WHERE rank_in_group <= 10
),
bridge AS (
    SELECT snapshot_date, game_id, tag_id AS platform_id, tag_slug AS platform_slug, tag_name AS platform_name
    FROM current_tags WHERE kind = 'platform'
),
null_counts (relation, column_name, failures) AS (
    SELECT 'release_calendar', * FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM calendar) ON COLUMNS(*))
    UNION ALL
    SELECT 'top_titles', * FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM top) ON COLUMNS(*))
    UNION ALL
    SELECT 'platform_bridge', * FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM bridge) ON COLUMNS(*))
),
results (relation, rule, column_name, failures) AS (
    SELECT relation, 'not_null', column_name, failures FROM null_counts
    UNION ALL
    SELECT 'release_calendar', 'unique', 'game_id', count(*)
    FROM (SELECT game_id FROM calendar GROUP BY ALL HAVING count(game_id) > 1)
    UNION ALL
    SELECT 'release_calendar', 'accepted_values', 'release_bucket', count(DISTINCT release_bucket)
    FROM calendar WHERE release_bucket NOT IN ('recent', 'upcoming', 'tba')
    UNION ALL
    SELECT 'top_titles', 'accepted_values', 'title_group', count(DISTINCT title_group)
    FROM top WHERE title_group NOT IN ('recent_last_90_highest_rated', 'upcoming_next_90_most_added')
    UNION ALL
    SELECT 'release_calendar', 'relationships', 'game_id', count(game_id)
    FROM calendar ANTI JOIN current_titles USING (game_id)
    UNION ALL
    SELECT 'top_titles', 'relationships', 'game_id', count(game_id) FROM top ANTI JOIN calendar USING (game_id)
    UNION ALL
    SELECT 'platform_bridge', 'relationships', 'game_id', count(game_id)
    FROM bridge ANTI JOIN current_titles USING (game_id)
    UNION ALL
    SELECT 'release_calendar', 'non_empty', '*', (count(*) = 0)::BIGINT FROM calendar
    UNION ALL
    SELECT 'release_calendar', 'key_nulls', '*', count(*) - count(game_id || game_name || release_bucket)
    FROM calendar
)
SELECT *, max(failures) OVER () = 0 AS gate_passed FROM results
