SELECT
    d.snapshot_date,
    ifnull(a.release_bucket, 'absent') AS from_bucket,
    ifnull(b.release_bucket, 'absent') AS to_bucket,
    count(*) AS titles,
    count(*) FILTER (a.game_id IS NULL AND t.first_seen < d.previous_date) AS returned_titles
FROM stored_dates AS d
JOIN (SELECT game_id, min(snapshot_date) AS first_seen FROM history GROUP BY ALL) AS t
    ON t.first_seen <= d.snapshot_date
LEFT JOIN history AS a ON a.game_id = t.game_id AND a.snapshot_date = d.previous_date
LEFT JOIN history AS b ON b.game_id = t.game_id AND b.snapshot_date = d.snapshot_date
WHERE d.previous_date IS NOT NULL AND coalesce(a.game_id, b.game_id) IS NOT NULL
GROUP BY ALL
