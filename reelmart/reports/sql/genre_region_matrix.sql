-- Every occurring main market with every occurring genre.
WITH cells AS (
    SELECT region_code AS region_name, genre_name, count(*) AS n
    FROM localized JOIN movie_genres USING (tconst)
    WHERE region_code IN ('US', 'JP', 'FR', 'BR', 'DE') AND genre_name <> 'Unknown'
    GROUP BY ALL
),
grid AS (
    SELECT DISTINCT region_name, unnest((SELECT list(DISTINCT genre_name) FROM cells)) AS genre_name FROM cells
)
SELECT region_name, genre_name, coalesce(n, 0) AS adaptation_count
FROM grid LEFT JOIN cells USING (region_name, genre_name)
