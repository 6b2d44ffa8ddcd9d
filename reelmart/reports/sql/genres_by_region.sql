-- A version counts once in each named genre of its film.
SELECT region_code AS region_name, genre_name, count(*) AS adaptation_count
FROM localized JOIN movie_genres USING (tconst)
WHERE region_code IN ('US', 'JP', 'FR', 'BR', 'DE') AND genre_name <> 'Unknown'
GROUP BY ALL
