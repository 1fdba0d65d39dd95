SELECT
    genre, title_group,
    row_number() OVER (PARTITION BY genre, title_group ORDER BY overall_rank) AS rank_in_group,
    game_id, game_name, released, rating, added
FROM (SELECT * RENAME (rank_in_group AS overall_rank), unnest(genres) AS genre FROM current_ranked)
QUALIFY rank_in_group <= 10
