-- The title dimension before the feeds against the one after them.
WITH films_before AS (
    SELECT tconst, primarytitle, runtimeminutes, average_rating, num_votes,
           CAST(count(titleid) AS INT) AS localization_count,
           count(DISTINCT region) AS num_regions, count(DISTINCT language) AS num_languages
    FROM films LEFT JOIN ratings USING (tconst) LEFT JOIN title_akas ON titleid = tconst
    GROUP BY ALL
)
SELECT coalesce(a.tconst, b.tconst) AS tconst,
       CASE WHEN a.tconst IS NULL THEN 'added' WHEN b.tconst IS NULL THEN 'removed' ELSE 'changed' END AS difference,
       CASE WHEN difference = 'changed' THEN concat_ws(',',
           CASE WHEN a.primarytitle IS DISTINCT FROM b.primary_title THEN 'primary_title' END,
           CASE WHEN a.runtimeminutes IS DISTINCT FROM b.runtime_minutes THEN 'runtime_minutes' END,
           CASE WHEN a.average_rating IS DISTINCT FROM b.average_rating THEN 'average_rating' END,
           CASE WHEN a.num_votes IS DISTINCT FROM b.num_votes THEN 'num_votes' END,
           CASE WHEN a.localization_count <> b.localization_count THEN 'localization_count' END,
           CASE WHEN a.num_regions <> b.num_regions THEN 'num_regions' END,
           CASE WHEN a.num_languages <> b.num_languages THEN 'num_languages' END) END AS changed_columns,
       a.localization_count AS old_versions, b.localization_count AS new_versions
FROM films_before a FULL JOIN films_after b ON a.tconst = b.tconst
WHERE changed_columns IS DISTINCT FROM ''
