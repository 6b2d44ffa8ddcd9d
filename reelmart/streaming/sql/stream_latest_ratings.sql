-- Each film's newest valid reading, or else its starting values.
SELECT tconst, coalesce(CAST(round(averagerating, 1) AS DECIMAL(3,1)), average_rating) AS average_rating,
       coalesce(numvotes, num_votes) AS num_votes, reading_id, observed_at
FROM films LEFT JOIN ratings USING (tconst) LEFT JOIN newest_readings USING (tconst)
