WITH
first_rows AS (SELECT * FROM titles QUALIFY snapshot_date = min(snapshot_date) OVER (PARTITION BY game_id)),
slips AS (
    SELECT unnest(if(a.platforms = [], ['Unknown'], a.platforms)) AS platform, b.released - a.released AS delay
    FROM first_rows AS a JOIN last_seen_titles AS b USING (game_id)
    WHERE a.released > a.snapshot_date AND b.snapshot_date > a.snapshot_date
)
SELECT
    platform,
    count(*) AS titles,
    count(*) FILTER (delay > 0) AS delayed,
    count(*) FILTER (delay < 0) AS advanced,
    count(*) FILTER (delay IS NULL) AS undated,
    (delayed + undated) / count(*) AS slip_rate,
    median(delay::DOUBLE) FILTER (delay > 0) AS median_delay_days
FROM slips
GROUP BY platform
