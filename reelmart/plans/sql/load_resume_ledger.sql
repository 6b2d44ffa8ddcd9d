-- Each file is stored whole or not at all.
SELECT dataset, file_name, count(*) AS line_count, count(reason) AS bad_lines,
       CASE WHEN bad_lines = 0 THEN 'loaded' ELSE 'refused' END AS status,
       CASE WHEN bad_lines = 0 THEN line_count ELSE 0 END AS rows_stored
FROM judged_lines
GROUP BY dataset, file_name
