SELECT
    snapshot_date, run_id,
    if(failure IS NULL, 'succeeded', 'failed') AS status,
    failure,
    if(failure IS NULL, pages, 0)::INT AS pages_fetched,
    if(failure IS NULL, segments, 0)::INT AS segments_fetched,
    if(failure IS NULL, results, 0)::INT AS rows_loaded
FROM run_verdicts
