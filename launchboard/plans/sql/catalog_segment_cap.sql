SELECT segment, place, ((place + 39) // 40)::INT AS page_number, game_id, name, release_date AS released
FROM catalog_window
WHERE place <= 120
