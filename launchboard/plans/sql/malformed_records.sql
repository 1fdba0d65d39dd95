SELECT snapshot_date, run_id, segment, page_number, attempt, result_no, fault AS field, bad_value
FROM shaped_results
WHERE fault IS NOT NULL
