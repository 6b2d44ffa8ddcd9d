-- Welch's test on the logarithm of votes.
WITH samples AS (
    SELECT decade,
           count(*) FILTER (localized_versions > 0) AS n1, count(*) FILTER (localized_versions = 0) AS n2,
           avg(ln(num_votes)) FILTER (localized_versions > 0) AS m1,
           avg(ln(num_votes)) FILTER (localized_versions = 0) AS m2,
           var_samp(ln(num_votes)) FILTER (localized_versions > 0) / n1 AS e1,
           var_samp(ln(num_votes)) FILTER (localized_versions = 0) / n2 AS e2,
           n1 > 1 AND n2 > 1 AND count(DISTINCT (localized_versions > 0, num_votes)) > 2 AS defined
    FROM film_totals
    WHERE all_versions > 0 AND num_votes > 0
    GROUP BY decade
)
SELECT decade, n1 AS localized_films, n2 AS other_films, m1 AS localized_mean, m2 AS other_mean,
       CASE WHEN defined THEN (m1 - m2) / sqrt(e1 + e2) END AS t_value,
       CASE WHEN defined THEN (e1 + e2) ** 2 / (e1 ** 2 / (n1 - 1) + e2 ** 2 / (n2 - 1)) END AS degrees_of_freedom
FROM samples
