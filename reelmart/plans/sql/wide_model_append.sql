-- The wide facts of both batches, each counted within its own.
SELECT batch_no, tconst, region AS region_code, language AS language_code, isoriginaltitle AS is_original_title,
       CAST(count(*) FILTER (NOT isoriginaltitle) OVER (PARTITION BY batch_no, tconst) AS INT) AS localization_count
FROM version_batches JOIN movies ON titleid = tconst
WHERE startyear IS NOT NULL AND genres IS NOT NULL
