WITH members AS (
    SELECT
        *,
        if(known_rating = floor(known_rating), format('{:,}', known_rating::BIGINT),
            rtrim(rtrim(printf('%.2f', known_rating), '0'), '.')) AS rating_text
    FROM range_members WHERE snapshot_date = (SELECT max(snapshot_date) FROM game_snapshots)
)
SELECT
    ranges.window_no, ranges.window_name,
    count(game_id) AS titles,
    count(positive_rating) AS rated_titles,
    -- Whole millionths keep the sum exact, so that the division is the only rounding.
    printf('%.2f', sum(round(positive_rating * 1e6)) / (count(positive_rating) * 1e6))::DOUBLE AS avg_rating,
    if(count(game_id) = 0, 'n/a', any_value(name) FILTER (is_standout)) AS standout,
    CASE
        WHEN count(game_id) = 0 THEN 'n/a'
        WHEN ranges.first_day > 0 THEN 'added ' || ifnull(format('{:,}', any_value(added) FILTER (is_standout)), 'n/a')
        ELSE 'rating ' || ifnull(any_value(rating_text) FILTER (is_standout), 'n/a')
    END AS standout_metric
FROM release_ranges AS ranges LEFT JOIN members USING (window_no)
GROUP BY ranges.window_no, ranges.window_name, ranges.first_day
