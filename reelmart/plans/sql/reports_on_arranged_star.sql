-- The rows of the four main reports in one list.
WITH pairs AS (
    SELECT region_code AS region_name, language_code AS language_name, count(*) AS localized_count
    FROM localized
    WHERE region_code <> 'UNK' AND language_code <> 'UNK'
    GROUP BY ALL
    ORDER BY localized_count DESC, region_name, language_name
    LIMIT 20
),
levels AS (
    SELECT CASE localized_versions WHEN 0 THEN 'Not Localized' WHEN 1 THEN 'Localized (1 region)'
                                   ELSE 'Highly Localized (2+ regions)' END AS localization_level,
           avg(num_votes) AS avg_votes, count(*) AS film_count
    FROM film_totals
    WHERE all_versions > 0 AND num_votes > 0
    GROUP BY ALL
),
genres AS (
    SELECT region_code AS region_name, genre_name, count(*) AS adaptation_count
    FROM localized JOIN movie_genres USING (tconst)
    WHERE region_code IN ('US', 'JP', 'FR', 'BR', 'DE') AND genre_name <> 'Unknown'
    GROUP BY ALL
),
trend AS (
    SELECT decade, genre_name, count(*) AS localized_films
    FROM localized JOIN movie_genres USING (tconst)
    WHERE year BETWEEN 1980 AND 2029 AND genre_name IN ('Drama', 'Comedy', 'Action', 'Animation', 'Sci-Fi')
    GROUP BY ALL
)
SELECT report_name, region_name, language_name, localization_level, genre_name, decade,
       coalesce(localized_count, film_count, adaptation_count, localized_films) AS total, avg_votes
FROM (SELECT 'top_region_languages' AS report_name, * FROM pairs
      UNION ALL BY NAME SELECT 'votes_by_localization' AS report_name, * FROM levels
      UNION ALL BY NAME SELECT 'genres_by_region' AS report_name, * FROM genres
      UNION ALL BY NAME SELECT 'genre_trend' AS report_name, * FROM trend)
