-- An original version closes a gap too.
WITH candidates AS (
    SELECT unnest(['US', 'JP', 'FR', 'BR', 'DE']) AS region_code, tconst, num_votes, market_count
    FROM film_totals WHERE num_votes > 0
)
SELECT region_code,
       CAST(row_number() OVER (PARTITION BY region_code ORDER BY num_votes DESC, tconst) AS INT) AS gap_rank,
       tconst, num_votes, market_count AS other_regions
FROM candidates ANTI JOIN versions USING (tconst, region_code)
QUALIFY gap_rank <= 100
