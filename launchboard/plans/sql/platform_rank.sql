SELECT DISTINCT
    snapshot_date, game_id,
    dense_rank() OVER (PARTITION BY game_id ORDER BY tag_name)::INT AS platform_rank,
    tag_name AS platform_name
FROM current_tags
WHERE kind = 'platform'
