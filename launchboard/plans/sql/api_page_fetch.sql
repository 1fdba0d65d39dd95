SELECT
    snapshot_date, run_id, segment, page_number,
    coalesce(attempt, 3) AS attempts,
    [0, 1, 3][coalesce(attempt, 3)] AS backoff_seconds,
    result_count::INT AS result_count,
    if(outcome = 'missing', 'failed', outcome) AS outcome
FROM reached_pages
