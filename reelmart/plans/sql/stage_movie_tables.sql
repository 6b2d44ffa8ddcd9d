-- Every movie with its rating and its number of versions.
SELECT tconst, primarytitle, startyear, runtimeminutes, genres, averagerating, numvotes,
       (SELECT count(*) FROM title_akas WHERE titleid = tconst) AS staged_versions
FROM movies LEFT JOIN title_ratings USING (tconst)
