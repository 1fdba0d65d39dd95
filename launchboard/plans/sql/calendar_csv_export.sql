SELECT
    row_number() OVER (
        ORDER BY
            released > snapshot_date DESC NULLS LAST, released, known_rating DESC NULLS LAST, name NULLS LAST, game_id
    ) AS row_no,
    snapshot_date, window_start_date, window_end_date, game_id, nullif(name, '') AS game_name,
    release_bucket, released, days_from_snapshot, primary_platform, platform_names, genre_names,
    rating, ratings_count, metacritic, added, source_url
FROM current_titles
