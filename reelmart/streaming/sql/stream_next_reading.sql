-- By brute force: the first of all the readings within a week of the event.
SELECT event_id, titleid, reading_id, observed_at, numvotes
FROM version_events
LEFT JOIN valid_readings ON tconst = titleid AND observed_at BETWEEN added_at AND added_at + INTERVAL 7 DAY
WHERE titleid IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY observed_at, reading_id) = 1
