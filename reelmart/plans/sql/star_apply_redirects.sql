-- The films that were not merged away, each with its own versions and those of the ids that lead to it.
WITH RECURSIVE merged AS (
    SELECT old_tconst, tconst
    FROM title_redirects JOIN films ON new_tconst = tconst
    WHERE tconst NOT IN (SELECT old_tconst FROM title_redirects)
    UNION ALL
    SELECT r.old_tconst, tconst FROM title_redirects r JOIN merged ON r.new_tconst = merged.old_tconst
),
moved AS (
    SELECT coalesce(tconst, titleid) AS tconst, titleid, old_tconst, region, language
    FROM title_akas LEFT JOIN merged ON titleid = old_tconst
),
totals AS (
    SELECT tconst, year, num_votes, count(titleid) AS fact_rows, count(old_tconst) AS gained_versions,
           CAST(count(DISTINCT region) AS INT) AS num_regions, CAST(count(DISTINCT language) AS INT) AS num_languages
    FROM films LEFT JOIN ratings USING (tconst) LEFT JOIN moved USING (tconst)
    WHERE tconst NOT IN (SELECT old_tconst FROM merged)
    GROUP BY ALL
)
SELECT tconst, (SELECT count(*) FROM merged WHERE merged.tconst = totals.tconst) AS merged_ids, gained_versions,
       num_votes, CAST(fact_rows AS INT) AS localization_count, num_regions, num_languages, fact_rows,
       (SELECT count(*) FROM movie_genres WHERE movie_genres.tconst = totals.tconst) AS bridge_rows,
       CASE WHEN fact_rows > 0 THEN year END AS fact_year
FROM totals
