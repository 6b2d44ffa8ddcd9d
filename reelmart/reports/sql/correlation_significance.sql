-- Pearson's r with Fisher's 95% interval.
WITH measured AS (
    SELECT decade, all_versions AS x, unnest(['votes', 'rating']) AS measure,
           unnest([CAST(num_votes AS DOUBLE), CAST(average_rating AS DOUBLE)]) AS y
    FROM film_totals WHERE num_votes IS NOT NULL AND average_rating IS NOT NULL
),
correlated AS (
    SELECT measure, decade, count(*) AS films,
           CASE WHEN count(*) >= 4 AND count(DISTINCT x) > 1 AND count(DISTINCT y) > 1 THEN corr(x, y) END AS r
    FROM measured GROUP BY GROUPING SETS ((measure, decade), (measure))
)
SELECT *, CASE WHEN abs(r) <= 0.999999 THEN tanh(atanh(r) - 1.96 / sqrt(films - 3)) END AS ci_low,
          CASE WHEN abs(r) <= 0.999999 THEN tanh(atanh(r) + 1.96 / sqrt(films - 3)) END AS ci_high,
          0 NOT BETWEEN ci_low AND ci_high AS significant
FROM correlated
