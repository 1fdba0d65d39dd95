SELECT *, titles - lag(titles) OVER (PARTITION BY window_name ORDER BY snapshot_date) AS titles_change
FROM (
    SELECT
        snapshot_date, window_name,
        count(game_id) AS titles,
        count(positive_rating) AS rated_titles,
        avg(positive_rating) AS avg_rating,
        any_value(game_id) FILTER (is_standout) AS standout_id
    FROM (SELECT snapshot_date, window_name FROM stored_dates, release_ranges)
    LEFT JOIN range_members USING (snapshot_date, window_name)
    GROUP BY ALL
)
