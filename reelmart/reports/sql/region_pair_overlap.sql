-- By brute force: every pair of each film's markets.
WITH sized AS (
    SELECT *, count(*) OVER (PARTITION BY region_code) AS size FROM markets
)
SELECT a.region_code AS region_a, b.region_code AS region_b, a.size AS films_a, b.size AS films_b,
       count(*) AS shared_films,
       count(*) / (a.size + b.size - count(*)) AS jaccard
FROM sized a JOIN sized b ON a.tconst = b.tconst AND a.region_code < b.region_code
GROUP BY a.region_code, b.region_code, a.size, b.size
