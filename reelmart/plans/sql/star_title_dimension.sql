-- Every film with its rating and the counts over all of its versions.
SELECT tconst, primarytitle AS primary_title, titletype AS title_type, runtimeminutes AS runtime_minutes,
       average_rating, num_votes,
       CAST(count(titleid) AS INT) AS localization_count,
       CAST(count(DISTINCT region) AS INT) AS num_regions,
       CAST(count(DISTINCT language) AS INT) AS num_languages
FROM films LEFT JOIN ratings USING (tconst) LEFT JOIN title_akas ON titleid = tconst
GROUP BY ALL
