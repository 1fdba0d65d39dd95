WITH pieces AS (
    SELECT regexp_replace(piece, '^[\s\v\x85\p{Z}]+|[\s\v\x85\p{Z}]+$', '', 'g') AS genre
    FROM (
        SELECT unnest(flatten([string_split(g, ',') FOR g IN genres])) AS piece
        FROM current_titles WHERE days_from_snapshot BETWEEN 1 AND 90
    )
)
SELECT row_number() OVER (ORDER BY titles DESC, genre)::INT AS place, genre, titles
FROM (SELECT genre, count(*) AS titles FROM pieces WHERE genre <> '' GROUP BY ALL)
QUALIFY place <= 5
