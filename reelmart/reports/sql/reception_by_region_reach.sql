-- Bands go by distinct markets, not by versions.
SELECT CASE WHEN market_count >= 10 THEN '10+' WHEN market_count >= 5 THEN '5-9' WHEN market_count >= 2 THEN '2-4'
            ELSE CAST(market_count AS TEXT) END AS reach_band,
       count(*) AS films, avg(num_votes) AS avg_votes, median(num_votes) AS median_votes,
       avg(average_rating) AS avg_rating,
       CAST(sum(average_rating * num_votes) AS DOUBLE)
           / sum(num_votes) FILTER (average_rating IS NOT NULL) AS weighted_rating
FROM film_totals
WHERE num_votes > 0
GROUP BY reach_band
