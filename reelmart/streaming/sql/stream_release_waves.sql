-- A wave starts at each event that follows a pause of more than 24 hours.
WITH marked AS (
    SELECT *, added_at > lag(added_at) OVER (PARTITION BY titleid ORDER BY added_at) + INTERVAL 24 HOUR AS starts
    FROM version_events WHERE titleid IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY titleid ORDER BY added_at) AS wave FROM marked
)
SELECT titleid, min(added_at) AS wave_start, max(added_at) AS wave_end, count(*) AS versions,
       count(DISTINCT region) FILTER (region NOT IN ('\N', 'UNK')) AS regions
FROM numbered
GROUP BY titleid, wave
