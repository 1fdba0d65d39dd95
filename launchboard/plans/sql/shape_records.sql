SELECT * EXCLUDE (fault, bad_value) FROM shaped_results WHERE fault IS NULL
