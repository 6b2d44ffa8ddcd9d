-- Each film counts once in a region, however many versions it has there.
SELECT region_code,
       CAST(row_number() OVER (PARTITION BY region_code ORDER BY num_votes DESC, tconst) AS INT) AS film_rank,
       tconst, primarytitle AS primary_title, num_votes, count(*) AS local_versions
FROM localized JOIN ratings USING (tconst) JOIN movies USING (tconst)
WHERE region_code <> 'UNK' AND num_votes > 0
GROUP BY region_code, tconst, primarytitle, num_votes
QUALIFY film_rank <= 10
