SELECT row_number() OVER (ORDER BY titles DESC, platform)::INT AS place, platform, titles
FROM (
    SELECT primary_platform AS platform, count(*) AS titles
    FROM current_titles WHERE days_from_snapshot BETWEEN 1 AND 90 GROUP BY ALL
)
QUALIFY place <= 5
