-- The leading pairs of region and language among the loaded films.
SELECT region AS region_name, language AS language_name, count(*) AS localized_count
FROM loaded_akas JOIN loaded_basics ON titleid = tconst
WHERE titletype = 'movie' AND coalesce(runtimeminutes, 0) >= 0 AND isoriginaltitle IS NOT TRUE
  AND region NOT IN ('\N', 'UNK') AND language NOT IN ('\N', 'UNK')
GROUP BY region, language
ORDER BY localized_count DESC, region, language
LIMIT 20
