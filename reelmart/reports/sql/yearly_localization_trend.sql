-- Comparisons go by calendar year, not by neighbouring row.
WITH years AS (
    SELECT year, count(*) AS films, count(*) FILTER (localized_versions > 0) AS localized_films,
           CAST(sum(localized_versions) AS BIGINT) AS n
    FROM film_totals WHERE year >= 0 GROUP BY year
)
SELECT year, films, localized_films, n AS localized_versions,
       n - coalesce((SELECT n FROM years p WHERE p.year = y.year - 1), 0) AS yearly_change,
       (SELECT sum(n) FROM years p WHERE p.year BETWEEN y.year - 4 AND y.year) / 5 AS five_year_mean,
       CAST((SELECT sum(n) FROM years p WHERE p.year <= y.year) AS BIGINT) AS running_total
FROM years y
