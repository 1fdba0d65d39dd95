SELECT
    snapshot_date, window_start_date, window_end_date, game_id, slug, game_name, source_url,
    released, release_month, is_tba, release_bucket, days_from_snapshot,
    rating, ratings_count, metacritic, added, esrb_rating_name, background_image_url
FROM current_titles
