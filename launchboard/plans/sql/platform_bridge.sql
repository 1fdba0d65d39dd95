SELECT
    snapshot_date, game_id, tag_id AS platform_id, tag_slug AS platform_slug, tag_name AS platform_name,
    released_at AS platform_released_at
FROM current_tags
WHERE kind = 'platform'
