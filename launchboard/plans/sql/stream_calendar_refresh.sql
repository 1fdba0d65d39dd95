SELECT
    game_id, snapshot_date, snapshot_date = max(snapshot_date) OVER () AS is_current, game_name,
    released, release_bucket, days_from_snapshot, primary_platform, genre_names, rating, added
FROM last_seen_titles
