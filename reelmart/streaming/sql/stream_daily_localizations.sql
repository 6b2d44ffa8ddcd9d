-- Late means received more than 48 hours after being added.
SELECT CAST(added_at AS DATE) AS added_date, coalesce(nullif(region, '\N'), 'UNK') AS region_code,
       count(*) FILTER (received_at <= added_at + INTERVAL 48 HOUR) AS on_time_versions,
       count(*) FILTER (received_at > added_at + INTERVAL 48 HOUR) AS late_versions
FROM version_events
WHERE isoriginaltitle IS NOT TRUE
GROUP BY ALL
