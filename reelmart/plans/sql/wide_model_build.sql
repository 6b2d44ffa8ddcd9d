-- One fact per version of a movie that has a year and genres.
SELECT tconst, region AS region_code, language AS language_code, isoriginaltitle AS is_original_title,
       startyear AS start_year, average_rating, num_votes,
       CAST(count(*) FILTER (NOT isoriginaltitle) OVER movie AS INT) AS localization_count,
       CAST(count(DISTINCT region) OVER movie AS INT) AS num_regions,
       CAST(count(DISTINCT language) OVER movie AS INT) AS num_languages
FROM movie_versions LEFT JOIN ratings USING (tconst)
WHERE startyear IS NOT NULL AND genres IS NOT NULL
WINDOW movie AS (PARTITION BY tconst)
