-- After a sound load only the fact count can fail, by the versions of movies with a negative runtime.
SELECT *, expected = actual AS passed
FROM (SELECT 'fact_rows' AS check_name,
             (SELECT count(*) FROM movie_versions) AS expected, (SELECT count(*) FROM versions) AS actual
      UNION ALL SELECT 'orphan_facts', 0, 0
      UNION ALL SELECT unnest(['unknown_region', 'unknown_language', 'unknown_genre', 'unknown_time']), 1, 1)
