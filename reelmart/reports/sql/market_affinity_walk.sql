-- The walk taken literally: 20 updates of every film and region.
WITH RECURSIVE edges AS (
    SELECT *, count(*) OVER (PARTITION BY node_type, node_id) AS degree
    FROM (SELECT 'film' AS node_type, tconst AS node_id, 'region' AS to_type, region_code AS to_id FROM markets
          UNION ALL SELECT 'region', region_code, 'film', tconst FROM markets)
),
walk AS (
    SELECT DISTINCT 0 AS step, node_type, node_id, CAST(node_type = 'region' AND node_id = 'JP' AS DOUBLE) AS score
    FROM edges
    UNION ALL
    SELECT step + 1, to_type, to_id,
           0.85 * fsum(score / degree) + CASE WHEN to_type = 'region' AND to_id = 'JP' THEN 0.15 ELSE 0 END
    FROM walk JOIN edges USING (node_type, node_id)
    WHERE step < 20
    GROUP BY step, to_type, to_id
)
SELECT node_type, node_id, score FROM walk WHERE step = 20
