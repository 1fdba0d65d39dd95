WITH
launches AS (
    SELECT game_id, tag_name AS platform, min(released_at) AS launch
    FROM current_tags WHERE kind = 'platform' AND released_at IS NOT NULL GROUP BY ALL
),
lags AS (
    SELECT platform, (launch - min(launch) OVER (PARTITION BY game_id))::BIGINT AS wait
    FROM launches
    QUALIFY count(*) OVER (PARTITION BY game_id) > 1
)
SELECT
    platform,
    count(*) AS titles,
    count(*) FILTER (wait = 0) AS first_wave,
    avg(wait) AS avg_lag_days,
    max(wait) AS max_lag_days,
    median(wait::DOUBLE) FILTER (wait > 0) AS median_late_days
FROM lags
GROUP BY platform
