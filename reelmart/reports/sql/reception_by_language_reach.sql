WITH reached AS (
    SELECT *, (SELECT count(DISTINCT nullif(language_code, 'UNK')) FROM localized l WHERE l.tconst = films.tconst) AS n
    FROM films JOIN ratings USING (tconst)
    WHERE num_votes > 0
)
SELECT CASE WHEN n < 2 THEN CAST(n AS TEXT) WHEN n < 5 THEN '2-4' WHEN n < 10 THEN '5-9' ELSE '10+' END AS reach_band,
       count(*) AS films, avg(num_votes) AS avg_votes, median(num_votes) AS median_votes,
       avg(average_rating) AS avg_rating,
       CAST(sum(average_rating * num_votes) AS DOUBLE)
           / sum(num_votes) FILTER (average_rating IS NOT NULL) AS weighted_rating
FROM reached
GROUP BY ALL
