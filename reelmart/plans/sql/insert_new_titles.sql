-- The stored titles, and the first upsert of each title that they lack.
SELECT *, false AS inserted FROM title_basics
UNION ALL
SELECT * EXCLUDE (change_id, changed_at, received_at, change_type), true
FROM valid_changes
WHERE change_type = 'upsert' AND tconst NOT IN (SELECT tconst FROM title_basics)
QUALIFY change_id = min(change_id) OVER (PARTITION BY tconst)
