SELECT game_id, ifnull(COLUMNS(* EXCLUDE (game_id)), 'n/a')
FROM (
    SELECT
        game_id, game_name,
        released::VARCHAR AS released,
        format('{:,}', days_from_snapshot) AS days_from_snapshot,
        if(is_tba, 'True', 'False') AS is_tba,
        if(updated_time::TIME = TIME '00:00:00', updated_time::DATE::VARCHAR, updated_time::VARCHAR) AS updated_at,
        if(known_rating = floor(known_rating), format('{:,}', known_rating::BIGINT),
            rtrim(rtrim(printf('%.2f', known_rating), '0'), '.')) AS rating,
        format('{:,}', ratings_count) AS ratings_count,
        format('{:,}', metacritic) AS metacritic,
        format('{:,}', added) AS added
    FROM current_titles
)
