SELECT
    snapshot_date, window_start_date, window_end_date, run_id, segment, page_number,
    game_id, slug, game_name, source_url, released, is_tba, updated_time AS updated_at,
    rating, ratings_count, metacritic, added,
    ifnull(platforms_json, '[]') AS platforms_json,
    ifnull(genres_json, '[]') AS genres_json,
    ifnull(stores_json, '[]') AS stores_json,
    esrb_rating_json, esrb_rating_name, background_image_url
FROM current_titles
