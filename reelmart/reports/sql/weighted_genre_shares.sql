-- A version of a film with n genres weighs 1/n in each.
WITH weights AS (
    SELECT tconst, coalesce(genre_name, 'Unknown') AS genre_name, 1 / count(*) OVER (PARTITION BY tconst) AS weight
    FROM films LEFT JOIN movie_genres USING (tconst)
)
SELECT decade, genre_name, count(*) AS versions, fsum(weight) AS weighted_versions,
       weighted_versions / (SELECT count(*) FROM localized d WHERE d.decade = v.decade) AS share
FROM localized v JOIN weights USING (tconst)
GROUP BY decade, genre_name
