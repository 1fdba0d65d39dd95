WITH
by_platform AS (SELECT *, unnest(platforms) AS platform FROM current_titles),
totals AS (SELECT platform, count(*) AS platform_titles FROM by_platform GROUP BY ALL),
pairs AS (
    SELECT
        platform, store,
        count(*) AS titles,
        count(*) FILTER (len(stores) = 1) AS exclusive_titles,
        count(*) FILTER (released > snapshot_date) AS upcoming_titles
    FROM (SELECT *, unnest(stores) AS store FROM by_platform)
    GROUP BY ALL
)
SELECT *, titles / platform_titles AS coverage FROM pairs JOIN totals USING (platform)
