SELECT CASE WHEN startyear >= 0 THEN startyear // 10 * 10 ELSE -1 END AS decade,
       count(DISTINCT tconst) AS staged_movies,
       count(DISTINCT tconst) FILTER (coalesce(runtimeminutes, 0) >= 0) AS published_films,
       count(titleid) AS staged_versions,
       count(titleid) FILTER (coalesce(runtimeminutes, 0) >= 0) AS published_facts
FROM movies LEFT JOIN title_akas ON titleid = tconst
GROUP BY ALL
