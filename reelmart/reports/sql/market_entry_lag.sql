WITH entries AS (
    SELECT region, min(added_at) AS entered_at,
           (epoch_us(entered_at) - min(epoch_us(entered_at)) OVER (PARTITION BY tconst)) // 60_000_000 AS lag
    FROM akas_feed JOIN films ON titleid = tconst
    WHERE isoriginaltitle IS NOT TRUE AND region NOT IN ('\N', 'UNK')
    GROUP BY tconst, region
    QUALIFY count(*) OVER (PARTITION BY tconst) > 1
)
SELECT region AS region_code, count(*) AS films, count(*) FILTER (lag = 0) AS first_entries,
       median(lag) AS median_lag_minutes
FROM entries
GROUP BY region
