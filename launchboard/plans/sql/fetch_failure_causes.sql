SELECT
    snapshot_date, run_id, segment, page_number,
    CASE WHEN attempt IS NULL THEN 'no_answer' WHEN http_status IS NULL THEN 'timeout'
        WHEN http_status <> 200 THEN 'http_error' ELSE 'bad_body' END AS cause,
    http_status,
    format(
        'Page {} of the {} titles from {} to {} could not be fetched: {}.',
        page_number, segment,
        snapshot_date + if(segment = 'recent', -365, 1), snapshot_date + if(segment = 'recent', 0, 365),
        concat_ws(', status ', cause, http_status)
    ) AS error_message
FROM (
    SELECT snapshot_date, run_id, segment, ifnull(page_number, 1) AS page_number
    FROM (SELECT DISTINCT snapshot_date, run_id, unnest(['recent', 'upcoming']) AS segment FROM api_pages)
    LEFT JOIN reached_pages USING (snapshot_date, run_id, segment)
    WHERE ifnull(outcome, 'missing') IN ('failed', 'missing')
    QUALIFY segment = min(segment) OVER (PARTITION BY snapshot_date, run_id)
)
LEFT JOIN (SELECT DISTINCT * EXCLUDE (fetched_at, body) FROM api_pages WHERE attempt = 3)
    USING (snapshot_date, run_id, segment, page_number)
