-- Non-null title ids without a title of any type.
SELECT child_table, missing_id, count(*) AS row_count
FROM (SELECT 'title_akas' AS child_table, titleid AS missing_id FROM title_akas
      UNION ALL SELECT 'title_ratings', tconst FROM title_ratings
      UNION ALL SELECT 'akas_feed', titleid FROM akas_feed
      UNION ALL SELECT 'ratings_feed', tconst FROM ratings_feed)
WHERE missing_id IS NOT NULL AND missing_id NOT IN (SELECT tconst FROM title_basics)
GROUP BY ALL
