WITH weekly AS (
    SELECT *, floor(-days_from_snapshot / 7)::INT AS week_no
    FROM titles
    WHERE abs(days_from_snapshot) <= 90
    QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY game_id, week_no)
)
SELECT
    genre, week_no,
    count(*) AS titles,
    median(added::DOUBLE) AS median_added,
    count(positive_rating) AS rated_titles,
    avg(positive_rating) AS avg_rating
FROM (SELECT *, unnest(genres) AS genre FROM weekly)
GROUP BY ALL
