-- The unknown members, and the values of all movies whatever their runtime.
SELECT *
FROM (VALUES ('region', 'UNK', NULL), ('language', 'UNK', NULL), ('genre', 'Unknown', NULL), ('time', '-1', -1))
    AS seeds(dim_name, member_code, decade)
UNION SELECT 'region', region, NULL FROM movie_versions WHERE region <> '\N'
UNION SELECT 'language', language, NULL FROM movie_versions WHERE language <> '\N'
UNION SELECT 'genre', genre_name, NULL FROM movie_genres
UNION SELECT 'time', CAST(startyear AS TEXT), startyear // 10 * 10 FROM movies WHERE startyear >= 0
