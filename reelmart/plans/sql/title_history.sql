-- A period runs from a step that alters the title's state to the next such step.
WITH steps AS (
    SELECT tconst, NULL AS changed_at, (titletype, primarytitle, startyear, runtimeminutes, genres) AS state
    FROM title_basics
    UNION ALL
    SELECT tconst, changed_at,
           CASE WHEN change_type = 'upsert' THEN (titletype, primarytitle, startyear, runtimeminutes, genres) END
    FROM valid_changes
    QUALIFY change_id = max(change_id) OVER (PARTITION BY tconst, changed_at)
),
alterations AS (
    SELECT * FROM steps
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY tconst ORDER BY changed_at NULLS FIRST)
),
periods AS (
    SELECT *, lead(changed_at) OVER (PARTITION BY tconst ORDER BY changed_at NULLS FIRST) AS valid_to FROM alterations
)
SELECT tconst, CAST(row_number() OVER (PARTITION BY tconst ORDER BY changed_at NULLS FIRST) AS INT) AS revision,
       state[1] AS titletype, state[2] AS primarytitle, state[3] AS startyear,
       state[4] AS runtimeminutes, state[5] AS genres,
       changed_at AS valid_from, valid_to
FROM periods
WHERE state IS NOT NULL
