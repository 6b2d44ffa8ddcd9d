-- Only null is missing.
SELECT titleid IS NULL AS missing_title, region IS NULL AS missing_region, language IS NULL AS missing_language,
       startyear IS NULL AS missing_year, count(*) AS row_count,
       NOT (missing_title OR missing_region OR missing_language OR missing_year) AS passed
FROM title_akas LEFT JOIN title_basics ON titleid = tconst
GROUP BY missing_title, missing_region, missing_language, missing_year
