SELECT
    snapshot_date, game_id,
    min(tag_name) AS primary_platform,
    array_to_string(list_sort(list(DISTINCT tag_name)), ', ') AS platform_names
FROM current_tags
WHERE kind = 'platform'
GROUP BY ALL
