-- The lines of the rating files that have no bad line, decoded.
SELECT value[1] AS tconst, CAST(value[2] AS DECIMAL(38,18)) AS averagerating, CAST(value[3] AS INT) AS numvotes
FROM loaded_lines
WHERE dataset = 'ratings'
