SELECT
    game_id,
    CASE WHEN update_id IS NULL THEN 'kept'
        WHEN game_id IN (SELECT game_id FROM title_catalog) THEN 'updated' ELSE 'inserted' END AS action,
    update_id, slug, name, released, tba, updated, rating, ratings_count, metacritic, added,
    coalesce(len(platforms), 0)::INT AS platform_entries
FROM (SELECT * FROM title_catalog UNION ALL BY NAME SELECT * FROM title_updates)
QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY updated DESC NULLS LAST, update_id DESC NULLS FIRST) = 1
