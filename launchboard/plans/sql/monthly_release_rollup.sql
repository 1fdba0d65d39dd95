WITH
labelled AS (SELECT *, ifnull(strftime(released, '%Y-%m'), 'tba') AS month_label FROM current_titles),
spread AS (
    SELECT
        unnest(['month_platform', 'month', 'platform', 'total']) AS grain,
        unnest([month_label, month_label, '*', '*']) AS release_month,
        unnest([labelled.primary_platform, '*', labelled.primary_platform, '*']) AS primary_platform,
        positive_rating, metacritic, added
    FROM labelled
)
SELECT
    grain, release_month, primary_platform,
    count(*) AS titles,
    count(positive_rating) AS rated_titles,
    avg(positive_rating) AS avg_rating,
    avg(metacritic) FILTER (metacritic > 0) AS avg_metacritic,
    ifnull(sum(added), 0)::BIGINT AS total_added
FROM spread
GROUP BY ALL
