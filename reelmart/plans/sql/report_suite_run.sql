-- The size of every audit and standing report.
WITH pairs AS (
    SELECT region_code FROM localized WHERE region_code <> 'UNK' AND language_code <> 'UNK'
    GROUP BY region_code, language_code ORDER BY count(*) DESC, region_code, language_code LIMIT 20
),
cells AS (
    SELECT DISTINCT region_code, genre_name FROM localized JOIN movie_genres USING (tconst)
    WHERE region_code IN ('US', 'JP', 'FR', 'BR', 'DE') AND genre_name <> 'Unknown'
),
points AS (
    SELECT DISTINCT decade, genre_name FROM localized JOIN movie_genres USING (tconst)
    WHERE year BETWEEN 1980 AND 2029 AND genre_name IN ('Drama', 'Comedy', 'Action', 'Animation', 'Sci-Fi')
)
SELECT 'audit_warehouse_load' AS report_name, 6 AS row_count
UNION ALL SELECT 'audit_title_values', count(*) FROM movies
UNION ALL SELECT 'top_region_languages', count(*) FROM pairs
UNION ALL SELECT 'top_regions', least(count(DISTINCT region_code), 10) FROM pairs
UNION ALL SELECT 'votes_by_localization', count(DISTINCT least(localized_versions, 2))
          FROM film_totals WHERE all_versions > 0 AND num_votes > 0
UNION ALL SELECT 'genres_by_region', count(*) FROM cells
UNION ALL SELECT 'genre_region_matrix', count(DISTINCT region_code) * count(DISTINCT genre_name) FROM cells
UNION ALL SELECT 'genre_trend', count(*) FROM points
UNION ALL SELECT 'genre_trend_series', count(DISTINCT genre_name) FROM points
UNION ALL SELECT 'localization_correlation', 1
