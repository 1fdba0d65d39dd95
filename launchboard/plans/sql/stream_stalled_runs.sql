WITH attempts AS (
    SELECT
        run_id, started_at,
        min(completed_at) AS ended_at,
        epoch_us(ifnull(min(completed_at), (SELECT max(received_at) FROM run_events))) - epoch_us(started_at) AS micros
    FROM run_events
    GROUP BY run_id, started_at
    HAVING bool_or(status = 'running')
)
SELECT run_id, started_at, ended_at, if(ended_at IS NULL, 'open', 'slow') AS verdict, micros // 1000000 AS elapsed_seconds
FROM attempts
WHERE micros > 1800000000
