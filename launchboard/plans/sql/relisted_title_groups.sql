WITH RECURSIVE
holders AS (
    SELECT * FROM (
        SELECT 'slug' AS kind, slug AS value, game_id FROM game_snapshots
        UNION
        SELECT 'image', background_image_url, game_id FROM game_snapshots
    )
    WHERE value <> ''
    QUALIFY count(*) OVER (PARTITION BY kind, value) <= 5
),
links AS (
    SELECT DISTINCT a.game_id AS member, b.game_id AS neighbour FROM holders AS a JOIN holders AS b USING (kind, value)
),
reach (game_id, member) AS (
    SELECT game_id, game_id FROM game_snapshots
    UNION
    SELECT game_id, neighbour FROM reach JOIN links USING (member)
)
SELECT game_id, min(member) AS group_id, count(*) AS group_size FROM reach GROUP BY game_id
