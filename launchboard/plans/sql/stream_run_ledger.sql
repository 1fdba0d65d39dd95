SELECT
    snapshot_date, status,
    count(*) AS runs,
    ifnull(sum(rows_loaded), 0)::BIGINT AS rows_loaded,
    ifnull(sum(pages_fetched), 0)::BIGINT AS pages_fetched,
    max(coalesce(completed_at, started_at)) AS last_change
FROM newest_runs
GROUP BY ALL
