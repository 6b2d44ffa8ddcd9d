-- The events of unlisted titles, against the first arrival of an upsert of that title.
SELECT event_id, titleid, title_received_at,
       CASE WHEN title_received_at IS NULL THEN 'waiting'
            WHEN title_received_at <= received_at THEN 'on_time' ELSE 'released' END AS status,
       CASE status WHEN 'on_time' THEN received_at WHEN 'released' THEN title_received_at END AS available_at
FROM version_events
LEFT JOIN (SELECT tconst, min(received_at) AS title_received_at
           FROM basics_changes WHERE change_type = 'upsert' GROUP BY tconst)
    ON titleid = tconst
WHERE titleid IS NOT NULL AND titleid NOT IN (SELECT tconst FROM title_basics)
