SELECT
    title_group, rank_in_group, count(*) OVER (PARTITION BY title_group) AS group_size,
    game_id, game_name, released, rating, metacritic, added
FROM current_ranked
