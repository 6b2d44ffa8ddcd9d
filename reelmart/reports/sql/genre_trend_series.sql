-- The trend's points as lists in decade order.
WITH points AS (
    SELECT decade, genre_name, count(*) AS n
    FROM localized JOIN movie_genres USING (tconst)
    WHERE year BETWEEN 1980 AND 2029 AND genre_name IN ('Drama', 'Comedy', 'Action', 'Animation', 'Sci-Fi')
    GROUP BY ALL
)
SELECT genre_name, list(decade ORDER BY decade) AS decades, list(n ORDER BY decade) AS localized_films
FROM points
GROUP BY genre_name
