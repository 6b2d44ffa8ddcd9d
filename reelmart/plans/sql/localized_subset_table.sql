-- Localized versions per pair of codes, unknown ones included.
SELECT region_code, language_code, count(*) AS localized_count FROM localized GROUP BY ALL
