WITH rejected (field, bad_value, game_id) AS (
    SELECT 'updated_at', updated_at, game_id FROM history WHERE updated_at IS NOT NULL AND updated_time IS NULL
    UNION ALL
    SELECT 'platform_released_at', day_text, game_id FROM tags WHERE day_text <> '' AND released_at IS NULL
    UNION ALL
    SELECT 'released', released, game_id FROM catalog WHERE released <> '' AND release_date IS NULL
)
SELECT field, bad_value, count(*) AS occurrences, count(DISTINCT game_id) AS titles FROM rejected GROUP BY ALL
