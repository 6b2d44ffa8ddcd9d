-- Mean votes by the number of localized versions.
SELECT CASE localized_versions WHEN 0 THEN 'Not Localized' WHEN 1 THEN 'Localized (1 region)'
                               ELSE 'Highly Localized (2+ regions)' END AS localization_level,
       avg(num_votes) AS avg_votes, count(*) AS film_count
FROM film_totals
WHERE all_versions > 0 AND num_votes > 0
GROUP BY ALL
