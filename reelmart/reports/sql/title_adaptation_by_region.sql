-- Each localized version falls in the first class that fits.
WITH classed AS (
    SELECT region_code,
           CASE WHEN nullif(title, '') IS NULL OR nullif(originaltitle, '') IS NULL THEN 'unnamed'
                WHEN title = originaltitle THEN 'kept'
                WHEN lower(trim(title, ' ')) = lower(trim(originaltitle, ' ')) THEN 'restyled'
                ELSE 'renamed' END AS class
    FROM localized WHERE region_code <> 'UNK'
)
SELECT region_code, count(*) FILTER (class = 'unnamed') AS unnamed, count(*) FILTER (class = 'kept') AS kept,
       count(*) FILTER (class = 'restyled') AS restyled, count(*) FILTER (class = 'renamed') AS renamed,
       renamed / nullif(count(*) - unnamed, 0) AS renamed_share
FROM classed
GROUP BY region_code
