WITH gains AS (
    SELECT
        window_start, game_id,
        last(added ORDER BY updated, update_id)::BIGINT - first(added ORDER BY updated, update_id) AS gain,
        count(*) AS updates
    FROM (SELECT *, updated::DATE - unnest(range(7))::INT AS window_start FROM edits WHERE added IS NOT NULL)
    GROUP BY ALL
)
SELECT
    window_start, row_number() OVER (PARTITION BY window_start ORDER BY gain DESC, game_id)::INT AS place,
    game_id, gain, updates
FROM gains
WHERE gain > 0
QUALIFY place <= 10
