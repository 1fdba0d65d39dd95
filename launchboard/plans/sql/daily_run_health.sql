WITH
days AS (
    SELECT unnest(generate_series(min(snapshot_date), max(snapshot_date), INTERVAL 1 DAY))::DATE AS snapshot_date
    FROM ingestion_runs
),
timed AS (
    SELECT
        *,
        CASE WHEN status = 'succeeded' AND completed_at >= started_at
            THEN (epoch_us(completed_at) - epoch_us(started_at)) / 1e6 END AS duration
    FROM ingestion_runs
),
errors AS (
    SELECT snapshot_date, split_part(error_message, chr(10), 1) AS top_error
    FROM ingestion_runs
    WHERE status = 'failed' AND error_message IS NOT NULL
    GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY snapshot_date ORDER BY count(*) DESC, top_error) = 1
)
SELECT
    snapshot_date,
    count(run_id) AS runs,
    count(*) FILTER (status = 'succeeded') AS succeeded,
    count(*) FILTER (status = 'failed') AS failed,
    count(*) FILTER (status = 'running') AS running,
    coalesce(sum(rows_loaded) FILTER (status = 'succeeded'), 0)::BIGINT AS rows_loaded,
    quantile_cont(duration, 0.5) AS median_seconds,
    quantile_cont(duration, 0.95) AS p95_seconds,
    any_value(top_error) AS top_error
FROM days LEFT JOIN timed USING (snapshot_date) LEFT JOIN errors USING (snapshot_date)
GROUP BY snapshot_date
