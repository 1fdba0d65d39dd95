SELECT
    genre,
    count(*) AS titles,
    avg(score) AS avg_user_score,
    avg(metacritic) AS avg_critic_score,
    avg(abs(score - metacritic)) AS mean_abs_gap,
    if(count(DISTINCT score) > 1 AND count(DISTINCT metacritic) > 1, corr(score, metacritic), NULL) AS correlation
FROM (
    SELECT unnest(genres) AS genre, rating * 20 AS score, metacritic
    FROM last_seen_titles WHERE positive_rating IS NOT NULL AND metacritic > 0
)
GROUP BY genre
