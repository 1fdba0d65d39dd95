WITH
best AS (SELECT * FROM current_ranked WHERE rank_in_group = 1 AND days_from_snapshot <= 0),
awaited AS (SELECT * FROM current_ranked WHERE rank_in_group = 1 AND days_from_snapshot > 0)
SELECT
    max(snapshot_date) AS snapshot_date,
    min(window_start_date) AS recent_start,
    max(snapshot_date) + 1 AS upcoming_start,
    max(window_end_date) AS upcoming_end,
    count(*) AS titles,
    count(*) FILTER (days_from_snapshot BETWEEN -30 AND 0) AS last_30,
    count(*) FILTER (days_from_snapshot BETWEEN -90 AND 0) AS last_90,
    count(*) FILTER (days_from_snapshot BETWEEN 1 AND 30) AS next_30,
    count(*) FILTER (days_from_snapshot BETWEEN 1 AND 90) AS next_90,
    count(positive_rating) FILTER (days_from_snapshot BETWEEN -90 AND 0) AS rated_last_90,
    (SELECT name FROM best) AS best_recent_name,
    (SELECT known_rating FROM best) AS best_recent_rating,
    (SELECT name FROM awaited) AS most_awaited_name,
    (SELECT added FROM awaited) AS most_awaited_added
FROM current_titles
