SELECT snapshot_date, game_id, tag_id AS store_id, tag_slug AS store_slug, tag_name AS store_name
FROM current_tags
WHERE kind = 'store'
