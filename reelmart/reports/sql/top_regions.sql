-- Regional sums of the 20 largest pairs only.
WITH pairs AS (
    SELECT region_code, count(*) AS n FROM localized WHERE region_code <> 'UNK' AND language_code <> 'UNK'
    GROUP BY region_code, language_code ORDER BY n DESC, region_code, language_code LIMIT 20
)
SELECT region_code AS region_name, CAST(sum(n) AS BIGINT) AS localized_count
FROM pairs
GROUP BY region_code
ORDER BY localized_count DESC, region_name
LIMIT 10
