-- A withdrawn title loses all of its rows, and no other loses any.
WITH stored AS (
    SELECT tconst, count(*) AS facts, (SELECT count(*) FROM movie_genres g WHERE g.tconst = v.tconst) AS genre_count
    FROM movie_versions v
    GROUP BY tconst
)
SELECT tconst, facts AS facts_before, facts * genre_count AS bridge_before,
       CASE WHEN change_type = 'delete' THEN 0 ELSE facts END AS facts_after, facts_after * genre_count AS bridge_after
FROM stored LEFT JOIN last_changes USING (tconst)
