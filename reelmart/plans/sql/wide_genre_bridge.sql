-- One row per wide fact and genre; the null marker is an ordinary genre here.
SELECT tconst, region AS region_code, language AS language_code,
       unnest(list_distinct(string_split(genres, ','))) AS genre_name
FROM movie_versions
WHERE startyear IS NOT NULL AND genres <> ''
