-- Each feed's messages per day of first arrival.
WITH deliveries AS (
    SELECT 'akas_feed' AS feed, event_id AS id, added_at AS happened_at, received_at FROM akas_feed
    UNION ALL SELECT 'ratings_feed', reading_id, observed_at, received_at FROM ratings_feed
    UNION ALL SELECT 'basics_changes', change_id, changed_at, received_at FROM basics_changes
)
SELECT feed, CAST(received_at AS DATE) AS received_date, count(DISTINCT id) AS messages, count(*) - messages AS repeats,
       count(DISTINCT id) FILTER (received_at > happened_at + INTERVAL 48 HOUR) AS late,
       count(DISTINCT id) FILTER (received_at < happened_at) AS early
FROM deliveries
GROUP BY feed, received_date
