WITH RECURSIVE
listed AS (SELECT game_id, unnest(platforms) AS platform FROM last_seen_titles),
total AS (SELECT count(DISTINCT game_id) AS n FROM listed),
singles AS (SELECT platform, list(game_id) AS ids FROM listed GROUP BY ALL),
bundles (members, holders) AS (
    SELECT [platform], ids FROM singles
    UNION ALL
    SELECT list_append(members, platform), list_intersect(holders, ids) AS shared
    FROM bundles JOIN singles ON platform > members[-1], total
    WHERE len(shared) >= 5 AND len(shared) * 100 >= n
)
SELECT
    array_to_string(members, ' + ') AS bundle,
    len(members)::INT AS bundle_size,
    len(holders) AS titles,
    len(holders) / n AS support
FROM bundles, total
WHERE len(members) > 1
