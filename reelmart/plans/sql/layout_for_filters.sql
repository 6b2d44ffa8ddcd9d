-- The arrangement changes no count.
SELECT is_original_title, decade, region_code, count(*) AS versions, count(DISTINCT tconst) AS films
FROM versions
GROUP BY ALL
