-- Codes of all movies, null included; genres and years of the movies that have both.
SELECT 'region' AS dim_name, region AS member_code, CAST(NULL AS INT) AS decade FROM movie_versions
UNION SELECT 'language', language, NULL FROM movie_versions
UNION SELECT 'genre', unnest(string_split(genres, ',')), NULL FROM movies WHERE startyear IS NOT NULL AND genres <> ''
UNION SELECT 'time', CAST(startyear AS TEXT), CAST(trunc(startyear / 10) * 10 AS INT)
      FROM movies WHERE startyear IS NOT NULL AND genres IS NOT NULL
