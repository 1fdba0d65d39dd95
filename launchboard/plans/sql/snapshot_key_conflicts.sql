SELECT
    snapshot_date, game_id,
    count(*) AS occurrences,
    count(DISTINCT run_id) AS runs,
    count(DISTINCT (run_id, segment, page_number)) AS pages,
    min(run_id) AS first_run_id
FROM shaped_results SEMI JOIN usable_pages USING (snapshot_date, run_id, segment, page_number, attempt)
WHERE game_id IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
