SELECT
    title_group, rank_in_group, snapshot_date, game_id, game_name, released, days_from_snapshot,
    primary_platform, genre_names, rating, metacritic, added, source_url
FROM current_ranked
WHERE rank_in_group <= 10
