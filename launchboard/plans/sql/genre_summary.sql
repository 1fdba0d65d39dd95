SELECT snapshot_date, game_id, array_to_string(list_sort(list(DISTINCT tag_name)), ', ') AS genre_names
FROM current_tags
WHERE kind = 'genre'
GROUP BY ALL
