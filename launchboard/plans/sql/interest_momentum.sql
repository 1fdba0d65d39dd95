WITH gains AS (
    SELECT
        now.game_id, now.game_name, now.released, now.added,
        old.snapshot_date AS baseline_date,
        old.added AS baseline_added,
        (now.added::BIGINT - old.added) / (now.snapshot_date - old.snapshot_date) AS gain_per_day
    FROM current_titles AS now
    LEFT JOIN game_snapshots AS old
        ON old.game_id = now.game_id AND old.added IS NOT NULL AND old.snapshot_date <= now.snapshot_date - 7
    WHERE now.released > now.snapshot_date AND now.added IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY now.game_id ORDER BY old.snapshot_date DESC) = 1
)
SELECT *, if(gain_per_day IS NULL, NULL, rank() OVER (ORDER BY gain_per_day DESC NULLS LAST)) AS momentum_rank
FROM gains
