WITH
islands AS (
    SELECT
        *,
        date_no - row_number() OVER (
            PARTITION BY game_id, game_name, released, is_tba, platform_names ORDER BY date_no
        ) AS island
    FROM titles JOIN stored_dates USING (snapshot_date)
),
versions AS (
    SELECT
        game_id, game_name, released, is_tba, platform_names, island,
        min(snapshot_date) AS valid_from,
        last(next_date ORDER BY snapshot_date) AS valid_to,
        count(*)::INT AS snapshots
    FROM islands GROUP BY ALL
)
SELECT
    game_id, row_number() OVER (PARTITION BY game_id ORDER BY valid_from)::INT AS version_no,
    valid_from, valid_to, snapshots, game_name, released, is_tba, platform_names
FROM versions
