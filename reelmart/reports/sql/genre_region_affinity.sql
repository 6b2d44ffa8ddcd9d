-- Observed counts against the product of their margins.
WITH cells AS (
    SELECT region_code, genre_name, count(*) AS n
    FROM localized JOIN movie_genres USING (tconst)
    WHERE region_code <> 'UNK' AND genre_name <> 'Unknown'
    GROUP BY ALL
),
grid AS (
    SELECT DISTINCT region_code, unnest((SELECT list(DISTINCT genre_name) FROM cells)) AS genre_name FROM cells
)
SELECT region_code, genre_name, coalesce(n, 0) AS observed,
       sum(n) OVER (PARTITION BY region_code) * sum(n) OVER (PARTITION BY genre_name) / sum(n) OVER () AS expected,
       observed / expected AS lift
FROM grid LEFT JOIN cells USING (region_code, genre_name)
