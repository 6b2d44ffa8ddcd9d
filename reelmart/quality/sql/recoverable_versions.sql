-- The versions of unlisted ids whose chain of redirects ends at a film.
WITH RECURSIVE ending AS (
    SELECT old_tconst, new_tconst AS tconst FROM title_redirects
    WHERE new_tconst NOT IN (SELECT old_tconst FROM title_redirects)
    UNION ALL
    SELECT r.old_tconst, tconst FROM title_redirects r JOIN ending ON r.new_tconst = ending.old_tconst
)
SELECT tconst, title_akas.*
FROM title_akas JOIN ending ON titleid = old_tconst JOIN films USING (tconst)
WHERE titleid NOT IN (SELECT tconst FROM title_basics)
