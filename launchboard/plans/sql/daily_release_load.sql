WITH
listed AS (
    SELECT
        snapshot_date, game_id, added, released AS release_date,
        unnest(if(platforms = [], ['Unknown'], platforms)) AS platform
    FROM current_titles WHERE abs(days_from_snapshot) <= 365
),
days AS (
    SELECT platform, snapshot_date + unnest(range(-365, 366))::INT AS release_date
    FROM (SELECT DISTINCT platform, snapshot_date FROM listed)
),
counts AS (
    SELECT
        platform, release_date,
        count(game_id) AS titles,
        first(game_id ORDER BY added DESC NULLS LAST, game_id) AS top_game_id
    FROM days LEFT JOIN listed USING (platform, release_date)
    GROUP BY ALL
)
SELECT
    platform, release_date, titles,
    sum(titles) OVER (PARTITION BY platform ORDER BY release_date ROWS 6 PRECEDING)::BIGINT AS titles_7d,
    sum(titles) OVER (PARTITION BY platform ORDER BY release_date)::BIGINT AS titles_to_date,
    top_game_id
FROM counts
