WITH
models (layer, model) AS (
    VALUES
        ('base', 'base_games'), ('base', 'platform_bridge'), ('base', 'genre_bridge'), ('base', 'store_bridge'),
        ('base', 'base_runs'), ('intermediate', 'release_cohorts'), ('intermediate', 'platform_summary'),
        ('intermediate', 'genre_summary'), ('marts', 'release_calendar'), ('marts', 'top_titles')
),
model_rows (of_model, game_id) AS (
    SELECT unnest(['base_games', 'release_cohorts', 'release_calendar']), game_id FROM current_titles
    UNION ALL SELECT kind || '_bridge', game_id FROM current_tags
    UNION ALL SELECT DISTINCT kind || '_summary', game_id FROM current_tags
    UNION ALL SELECT 'top_titles', game_id FROM current_ranked WHERE rank_in_group <= 10
    UNION ALL SELECT 'base_runs', NULL FROM ingestion_runs
)
SELECT
    layer, model,
    if(layer = 'marts', 'table', 'view') AS materialized,
    count(of_model) AS row_count,
    if(model = 'base_runs', NULL, count(DISTINCT game_id)) AS titles
FROM models LEFT JOIN model_rows ON model = of_model
GROUP BY layer, model
