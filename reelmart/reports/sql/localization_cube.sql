-- All eight groupings, each with its exact number of films.
SELECT region_code, language_code, decade, count(*) AS versions,
       count(*) FILTER (NOT is_original_title) AS localized_versions, count(DISTINCT tconst) AS films
FROM versions
GROUP BY CUBE (region_code, language_code, decade)
HAVING count(*) > 0
