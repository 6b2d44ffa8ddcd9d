-- Each film as it stood at three month ends, after the messages dated on or before that day.
WITH dates AS (
    SELECT unnest([DATE '2025-01-31', DATE '2025-02-28', DATE '2025-03-31']) AS snapshot_date
),
titles_then AS (
    SELECT *
    FROM dates JOIN (FROM title_basics UNION ALL BY NAME FROM valid_changes)
        ON changed_at IS NULL OR CAST(changed_at AS DATE) <= snapshot_date
    QUALIFY row_number() OVER (PARTITION BY snapshot_date, tconst ORDER BY changed_at DESC, change_id DESC) = 1
),
ratings_then AS (
    SELECT snapshot_date, tconst, averagerating, numvotes
    FROM dates JOIN (FROM title_ratings UNION ALL BY NAME FROM valid_readings)
        ON observed_at IS NULL OR CAST(observed_at AS DATE) <= snapshot_date
    QUALIFY row_number() OVER (PARTITION BY snapshot_date, tconst ORDER BY observed_at DESC, reading_id DESC) = 1
),
versions_then AS (
    SELECT snapshot_date, titleid AS tconst, titleid, region, language, isoriginaltitle
    FROM dates JOIN (FROM title_akas UNION ALL BY NAME FROM version_events)
        ON added_at IS NULL OR CAST(added_at AS DATE) <= snapshot_date
)
SELECT snapshot_date, tconst, CASE WHEN startyear >= 0 THEN startyear ELSE -1 END AS year,
       CAST(round(averagerating, 1) AS DECIMAL(3,1)) AS average_rating, numvotes AS num_votes,
       CAST(count(titleid) AS INT) AS localization_count,
       CAST(count(DISTINCT region) AS INT) AS num_regions,
       CAST(count(DISTINCT language) AS INT) AS num_languages,
       CAST(count(titleid) FILTER (isoriginaltitle IS NOT TRUE) AS INT) AS localized_versions
FROM titles_then
LEFT JOIN ratings_then USING (snapshot_date, tconst)
LEFT JOIN versions_then USING (snapshot_date, tconst)
WHERE change_type IS DISTINCT FROM 'delete' AND titletype = 'movie' AND coalesce(runtimeminutes, 0) >= 0
GROUP BY ALL
