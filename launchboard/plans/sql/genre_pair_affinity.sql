WITH listed AS (
    SELECT *, count(*) OVER (PARTITION BY genre) AS own_titles
    FROM (SELECT game_id, positive_rating, unnest(genres) AS genre FROM current_titles)
)
SELECT
    a.genre AS genre_a,
    b.genre AS genre_b,
    count(*) AS titles,
    count(*) * (SELECT count(DISTINCT game_id) FROM listed) / max(a.own_titles * b.own_titles) AS lift,
    avg(a.positive_rating) AS avg_rating
FROM listed AS a JOIN listed AS b ON a.game_id = b.game_id AND a.genre < b.genre
GROUP BY a.genre, b.genre
