-- The default statement: French versions of films with at least 1,000 votes.
SELECT region_code, decade, count(*) AS versions, count(DISTINCT tconst) AS films, max(average_rating) AS best_rating
FROM localized JOIN ratings USING (tconst)
WHERE language_code = 'fr' AND num_votes >= 1000
GROUP BY region_code, decade
