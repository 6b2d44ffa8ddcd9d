-- One fact per version of any movie.
SELECT tconst,
       coalesce(nullif(region, '\N'), 'Unknown') AS region_name,
       coalesce(nullif(language, '\N'), 'Unknown') AS language_name,
       startyear AS year, CAST(trunc(startyear / 10) * 10 AS INT) AS decade,
       isoriginaltitle AS is_original_title, average_rating, num_votes
FROM movie_versions LEFT JOIN ratings USING (tconst)
