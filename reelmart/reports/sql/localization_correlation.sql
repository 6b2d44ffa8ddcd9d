-- Pearson's r, or null where a variable is constant.
SELECT CASE WHEN count(DISTINCT all_versions) > 1 AND count(DISTINCT num_votes) > 1
            THEN corr(all_versions, num_votes) END AS corr_votes,
       CASE WHEN count(DISTINCT all_versions) > 1 AND count(DISTINCT average_rating) > 1
            THEN corr(all_versions, average_rating) END AS corr_rating
FROM film_totals
WHERE num_votes IS NOT NULL AND average_rating IS NOT NULL
