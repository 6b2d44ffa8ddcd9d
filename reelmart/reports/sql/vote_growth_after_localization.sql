-- The last valid reading at or before each of the two times.
WITH votes AS (
    SELECT tconst, observed_at, arg_max(numvotes, reading_id) AS numvotes FROM valid_readings GROUP BY ALL
)
SELECT event_id, titleid, region, a.numvotes AS votes_before, b.numvotes AS votes_after,
       b.numvotes - a.numvotes AS vote_gain
FROM version_events
ASOF LEFT JOIN votes a ON a.tconst = titleid AND added_at >= a.observed_at
ASOF LEFT JOIN votes b ON b.tconst = titleid AND added_at + INTERVAL 14 DAY >= b.observed_at
WHERE titleid IS NOT NULL AND isoriginaltitle IS NOT TRUE
