SELECT
    snapshot_date, snapshot_date - 365 AS window_start_date, snapshot_date + 365 AS window_end_date,
    'catalog-' || snapshot_date AS run_id, segment, ((place + 39) // 40)::INT AS page_number,
    game_id, slug, name, release_date AS released, coalesce(tba, false) AS tba,
    strftime(updated, '%Y-%m-%dT%H:%M:%S') AS updated_at,
    rating, ratings_count, metacritic, added,
    coalesce(json_normalize(to_json(platforms))::VARCHAR, '[]') AS platforms_json,
    coalesce(json_normalize(to_json(genres))::VARCHAR, '[]') AS genres_json,
    coalesce(json_normalize(to_json(stores))::VARCHAR, '[]') AS stores_json,
    json_normalize(to_json(esrb_rating))::VARCHAR AS esrb_rating_json,
    background_image AS background_image_url
FROM catalog_window
