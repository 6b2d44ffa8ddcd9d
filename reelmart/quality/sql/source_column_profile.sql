-- Every cell of the three tables, as text, with whether its column is text.
WITH cells AS (
    SELECT 'title_basics' AS table_name, column_name, cell.*
    FROM (UNPIVOT (SELECT {'value': CAST(COLUMNS(*) AS TEXT), 'kind': typeof(COLUMNS(*))} FROM title_basics)
          ON COLUMNS(*) INTO NAME column_name VALUE cell)
    UNION ALL SELECT 'title_akas', column_name, cell.*
    FROM (UNPIVOT (SELECT {'value': CAST(COLUMNS(*) AS TEXT), 'kind': typeof(COLUMNS(*))} FROM title_akas)
          ON COLUMNS(*) INTO NAME column_name VALUE cell)
    UNION ALL SELECT 'title_ratings', column_name, cell.*
    FROM (UNPIVOT (SELECT {'value': CAST(COLUMNS(*) AS TEXT), 'kind': typeof(COLUMNS(*))} FROM title_ratings)
          ON COLUMNS(*) INTO NAME column_name VALUE cell)
)
SELECT table_name, column_name, count(*) AS row_count, count(*) - count(value) AS null_count,
       count(DISTINCT value) AS distinct_count,
       CASE WHEN kind = 'VARCHAR' THEN count(*) FILTER (value = '\N') END AS marker_count,
       CASE WHEN kind = 'VARCHAR' THEN count(*) FILTER (value = '') END AS empty_count,
       CASE WHEN kind = 'VARCHAR' THEN count(*) FILTER (value <> trim(value, ' ')) END AS padded_count,
       CASE WHEN kind = 'VARCHAR' THEN CAST(max(length(value)) AS INT) END AS max_length
FROM cells
GROUP BY table_name, column_name, kind
