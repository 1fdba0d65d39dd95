WITH charts AS (
    SELECT *, date_no - row_number() OVER (PARTITION BY title_group, game_id ORDER BY date_no) AS island
    FROM ranked JOIN stored_dates USING (snapshot_date)
    WHERE rank_in_group <= 10
)
SELECT
    snapshot_date, title_group, rank_in_group, game_id, game_name,
    lag(rank_in_group) OVER stay AS previous_rank,
    row_number() OVER stay AS streak
FROM charts
WINDOW stay AS (PARTITION BY title_group, game_id, island ORDER BY date_no)
