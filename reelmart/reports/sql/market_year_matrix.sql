-- The seven counts partition each year's localized versions.
SELECT year,
       count(*) FILTER (region_code = 'US') AS us,
       count(*) FILTER (region_code = 'JP') AS jp,
       count(*) FILTER (region_code = 'FR') AS fr,
       count(*) FILTER (region_code = 'BR') AS br,
       count(*) FILTER (region_code = 'DE') AS de,
       count(*) FILTER (region_code NOT IN ('US', 'JP', 'FR', 'BR', 'DE', 'UNK')) AS other_regions,
       count(*) FILTER (region_code = 'UNK') AS unknown_region
FROM localized
GROUP BY year
