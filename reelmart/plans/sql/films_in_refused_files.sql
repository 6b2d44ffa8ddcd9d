-- Each title's first whole line, if no accepted file has the title, read as text under the star's rules.
WITH missed AS (
    SELECT * FROM decoded_lines
    WHERE dataset = 'basics' AND len(value) = 9 AND value[1] IS NOT NULL
    QUALIFY bool_and(refused) OVER (PARTITION BY value[1]) AND line_id = min(line_id) OVER (PARTITION BY value[1])
)
SELECT value[1] AS tconst, value[3] AS primary_title,
       coalesce(TRY_CAST(regexp_extract(value[6], '^ *([0-9]+) *$', 1) AS INT), -1) AS year,
       CASE WHEN year < 0 THEN -1 ELSE year // 10 * 10 END AS decade,
       TRY_CAST(regexp_extract(value[8], '^[0-9]+$') AS INT) AS runtime_minutes, file_name, line_no
FROM missed
WHERE value[2] = 'movie' AND (value[8] IS NULL OR runtime_minutes IS NOT NULL)
