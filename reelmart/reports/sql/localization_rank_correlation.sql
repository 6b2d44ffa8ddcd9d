-- Pearson's r of the ranks, with ties sharing their mean position.
WITH ranked AS (
    SELECT rank() OVER (ORDER BY all_versions) + (count(*) OVER (PARTITION BY all_versions) - 1) / 2 AS x,
           rank() OVER (ORDER BY num_votes) + (count(*) OVER (PARTITION BY num_votes) - 1) / 2 AS votes,
           rank() OVER (ORDER BY average_rating) + (count(*) OVER (PARTITION BY average_rating) - 1) / 2 AS rating
    FROM film_totals WHERE num_votes IS NOT NULL AND average_rating IS NOT NULL
)
SELECT count(*) AS films,
       CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT votes) > 1 THEN corr(x, votes) END AS rho_votes,
       CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT rating) > 1 THEN corr(x, rating) END AS rho_rating
FROM ranked
