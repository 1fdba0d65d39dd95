SELECT
    time_bucket(INTERVAL 10 MINUTES, fetched_at) AS window_start,
    segment,
    count(*) AS requests,
    count(*) FILTER (attempt > 1) AS retries,
    count(*) FILTER (http_status IS NULL) AS timeouts,
    count(*) FILTER (http_status <> 200) AS http_errors,
    count(*) FILTER (http_status = 200 AND json_type(try_cast(body AS JSON)) IS DISTINCT FROM 'OBJECT') AS bad_bodies,
    ifnull(sum(strlen(body)), 0)::BIGINT AS body_bytes
FROM (SELECT DISTINCT * FROM api_pages)
GROUP BY ALL
