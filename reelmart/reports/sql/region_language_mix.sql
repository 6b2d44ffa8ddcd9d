-- Each known region's total, and its leader among the known languages.
WITH totals AS (
    SELECT region_code, count(*) AS localized_count, count(DISTINCT nullif(language_code, 'UNK')) AS languages
    FROM localized WHERE region_code <> 'UNK' GROUP BY region_code
),
leaders AS (
    SELECT region_code, language_code AS top_language,
           count(*) / sum(count(*)) OVER (PARTITION BY region_code) AS top_language_share
    FROM localized WHERE language_code <> 'UNK' GROUP BY region_code, language_code
    QUALIFY row_number() OVER (PARTITION BY region_code ORDER BY count(*) DESC, language_code) = 1
)
SELECT region_code, localized_count, localized_count / (SELECT sum(localized_count) FROM totals) AS share,
       CAST(1 + (SELECT count(*) FROM totals t WHERE t.localized_count > totals.localized_count) AS INT) AS region_rank,
       languages, top_language, top_language_share
FROM totals LEFT JOIN leaders USING (region_code)
