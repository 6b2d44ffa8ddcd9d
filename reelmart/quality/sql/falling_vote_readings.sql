WITH counting AS (
    SELECT * FROM valid_readings QUALIFY reading_id = max(reading_id) OVER (PARTITION BY tconst, observed_at)
)
SELECT reading_id, tconst, observed_at, numvotes,
       lag(observed_at) OVER timeline AS previous_at, lag(numvotes) OVER timeline AS previous_votes
FROM counting
WINDOW timeline AS (PARTITION BY tconst ORDER BY observed_at)
QUALIFY numvotes < previous_votes
