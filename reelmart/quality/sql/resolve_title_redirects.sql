-- Walk back from the ids that are no old id; whatever this never reaches lies in or before a cycle.
WITH RECURSIVE ending AS (
    SELECT old_tconst, new_tconst AS final_tconst, 1 AS hops
    FROM title_redirects WHERE new_tconst NOT IN (SELECT old_tconst FROM title_redirects)
    UNION ALL
    SELECT r.old_tconst, final_tconst, hops + 1 FROM title_redirects r JOIN ending ON r.new_tconst = ending.old_tconst
)
SELECT old_tconst, final_tconst, hops,
       CASE WHEN hops IS NULL THEN 'cycle' WHEN tconst IS NULL THEN 'unlisted' ELSE 'listed' END AS status,
       (SELECT count(*) FROM title_akas WHERE titleid = old_tconst) AS versions
FROM title_redirects LEFT JOIN ending USING (old_tconst) LEFT JOIN title_basics ON final_tconst = tconst
