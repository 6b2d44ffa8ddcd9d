WITH states AS (
    SELECT * FROM valid_changes QUALIFY change_id = max(change_id) OVER (PARTITION BY tconst, changed_at)
    UNION ALL BY NAME
    SELECT *, TIMESTAMP '-infinity' AS changed_at, 'upsert' AS change_type FROM title_basics
)
SELECT event_id, titleid, added_at, change_type IS NOT DISTINCT FROM 'upsert' AS listed,
       if(listed, titletype, NULL) AS titletype, if(listed, primarytitle, NULL) AS primarytitle,
       if(listed, startyear, NULL) AS startyear, if(listed, runtimeminutes, NULL) AS runtimeminutes,
       if(listed, genres, NULL) AS genres
FROM version_events ASOF LEFT JOIN states ON titleid = tconst AND added_at >= changed_at
WHERE titleid IS NOT NULL
