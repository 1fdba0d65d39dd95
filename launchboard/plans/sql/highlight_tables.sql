WITH
shown AS (
    SELECT
        *,
        days_from_snapshot <= 0 AS is_recent,
        if(known_rating = floor(known_rating), format('{:,}', known_rating::BIGINT),
            rtrim(rtrim(printf('%.2f', known_rating), '0'), '.')) AS rating_text
    FROM current_ranked WHERE rank_in_group <= 5
),
cells AS (
    SELECT
        if(is_recent, 'recent', 'upcoming') AS table_name,
        rank_in_group::INT AS row_no,
        unnest(range(7)) AS slot,
        unnest([
            'rank', 'title', 'release_date', if(is_recent, 'days_since_release', 'days_until_release'),
            'platform', 'genres', if(is_recent, 'rating', 'added')
        ]) AS column_name,
        unnest([
            rank_in_group::VARCHAR, name, released::VARCHAR, abs(days_from_snapshot)::VARCHAR,
            primary_platform, genre_names, if(is_recent, rating_text, format('{:,}', added))
        ]) AS cell
    FROM shown
),
kept AS (
    SELECT * FROM cells QUALIFY table_name = 'upcoming' OR count(cell) OVER (PARTITION BY table_name, slot) > 0
)
SELECT
    table_name, row_no,
    row_number() OVER (PARTITION BY table_name, row_no ORDER BY slot)::INT AS column_no,
    column_name,
    ifnull(cell, 'n/a') AS cell
FROM kept
