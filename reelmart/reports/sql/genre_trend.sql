-- Localized versions of the main genres per decade.
SELECT decade, genre_name, count(*) AS localized_films
FROM localized JOIN movie_genres USING (tconst)
WHERE year BETWEEN 1980 AND 2029 AND genre_name IN ('Drama', 'Comedy', 'Action', 'Animation', 'Sci-Fi')
GROUP BY ALL
