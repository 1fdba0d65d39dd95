SELECT
    snapshot_date, game_id, game_name, released, release_month, release_bucket, days_from_snapshot,
    primary_platform, platform_names, genre_names, rating, ratings_count, metacritic, added
FROM titles
