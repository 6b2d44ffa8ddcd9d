-- The 20 largest pairs over the catalogue's versions and the feed's.
SELECT region AS region_name, language AS language_name,
       count(*) AS localized_count, count(*) FILTER (batch_no = 2) AS added_count
FROM version_batches JOIN films ON titleid = tconst
WHERE isoriginaltitle IS NOT TRUE AND region NOT IN ('\N', 'UNK') AND language NOT IN ('\N', 'UNK')
GROUP BY region, language
ORDER BY localized_count DESC, region, language
LIMIT 20
