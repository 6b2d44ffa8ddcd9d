-- The events of movies whose region is a member; every omitted column has its default.
SELECT event_id, tconst, region AS region_name, CAST(-1 AS BIGINT) AS language_id, CAST(-1 AS BIGINT) AS time_id,
       isoriginaltitle AS is_original_title,
       CAST(NULL AS DECIMAL(3,1)) AS average_rating, CAST(NULL AS INT) AS num_votes
FROM version_events JOIN movies ON titleid = tconst
WHERE region = 'Unknown' OR region IN (SELECT region FROM movie_versions WHERE region <> '\N')
