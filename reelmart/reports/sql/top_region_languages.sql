-- The 20 largest pairs of known codes.
SELECT region_code AS region_name, language_code AS language_name, count(*) AS localized_count
FROM localized
WHERE region_code <> 'UNK' AND language_code <> 'UNK'
GROUP BY ALL
ORDER BY localized_count DESC, region_name, language_name
LIMIT 20
