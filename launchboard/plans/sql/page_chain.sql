SELECT snapshot_date, run_id, segment, pages_kept, results_kept, pages - pages_kept AS pages_unused, stop_reason
FROM (
    SELECT
        snapshot_date, run_id, segment,
        count(*) FILTER (result_count > 0) AS pages_kept,
        coalesce(sum(result_count), 0)::BIGINT AS results_kept,
        arg_max(outcome, page_number) AS stop_reason
    FROM reached_pages GROUP BY ALL
)
JOIN (SELECT snapshot_date, run_id, segment, count(*) AS pages FROM landed_pages GROUP BY ALL)
    USING (snapshot_date, run_id, segment)
