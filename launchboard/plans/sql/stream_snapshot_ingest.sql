SELECT
    snapshot_date, game_id, run_id, segment, page_number, slug, name, released, tba,
    rating, ratings_count, metacritic, added
FROM loaded_rows
