SELECT snapshot_date, game_id, tag_id AS genre_id, tag_slug AS genre_slug, tag_name AS genre_name
FROM current_tags
WHERE kind = 'genre'
