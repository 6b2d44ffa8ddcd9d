-- Totals per genre over the films that have a version.
SELECT genre_name, count(*) AS films, CAST(sum(all_versions) AS BIGINT) AS versions,
       CAST(sum(localized_versions) AS BIGINT) AS localized_versions,
       CAST(sum(coalesce(num_votes, 0)) AS BIGINT) AS total_votes
FROM film_totals JOIN movie_genres USING (tconst)
WHERE all_versions > 0
GROUP BY genre_name
