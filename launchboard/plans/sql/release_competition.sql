WITH rivals AS (
    SELECT a.game_id, b.released AS rival_released, b.added AS rival_interest
    FROM current_titles AS a JOIN current_titles AS b USING (primary_platform)
    WHERE a.game_id <> b.game_id AND abs(a.released - b.released) <= 7 AND list_has_any(a.genres, b.genres)
)
SELECT
    game_id, released, primary_platform,
    count(rival_released) AS rivals,
    count(*) FILTER (rival_released = released) AS same_day_rivals,
    ifnull(sum(rival_interest), 0)::BIGINT AS rival_added
FROM current_titles LEFT JOIN rivals USING (game_id)
WHERE released > snapshot_date
GROUP BY ALL
