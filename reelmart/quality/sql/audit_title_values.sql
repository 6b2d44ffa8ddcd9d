-- The source's values against those that the title dimension must hold.
SELECT tconst, coalesce(runtimeminutes, 0) >= 0 AS in_warehouse,
       averagerating AS expected_rating,
       CASE WHEN in_warehouse THEN CAST(round(averagerating, 1) AS DECIMAL(3,1)) END AS actual_rating,
       count(titleid) AS expected_versions, CASE WHEN in_warehouse THEN count(titleid) END AS actual_versions,
       count(DISTINCT nullif(region, '\N')) AS expected_regions,
       CASE WHEN in_warehouse THEN count(DISTINCT region) END AS actual_regions,
       in_warehouse AND expected_rating IS NOT DISTINCT FROM actual_rating
                    AND expected_regions = actual_regions AS passed
FROM movies LEFT JOIN title_ratings USING (tconst) LEFT JOIN title_akas ON titleid = tconst
GROUP BY tconst, runtimeminutes, averagerating
