-- The films below the top level that got a localized event.
WITH risen AS (
    SELECT tconst, localized_versions AS before, before + count(*) AS after, list(added_at ORDER BY added_at) AS times,
           ['Not Localized', 'Localized (1 region)', 'Highly Localized (2+ regions)'] AS levels
    FROM film_totals JOIN version_events ON titleid = tconst
    WHERE localized_versions < 2 AND isoriginaltitle IS NOT TRUE
    GROUP BY tconst, localized_versions
)
SELECT tconst, levels[before + 1] AS old_level, levels[least(after, 2) + 1] AS new_level, after AS localized_count,
       times[least(after, 2) - before] AS reached_at
FROM risen
