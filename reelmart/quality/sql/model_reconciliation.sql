-- Each movie version, by whether each model counts it as localized.
WITH judged AS (
    SELECT coalesce(nullif(region, '\N'), 'UNK') AS region_code,
           startyear IS NULL OR genres IS NULL AS incomplete,
           coalesce(runtimeminutes, 0) >= 0 AND isoriginaltitle IS NOT TRUE AS star,
           NOT incomplete AND isoriginaltitle IS FALSE AS wide
    FROM movie_versions
)
SELECT region_code, count(*) FILTER (star) AS star_count, count(*) FILTER (wide) AS wide_count,
       count(*) FILTER (star AND NOT wide AND incomplete) AS lacks_year_or_genres,
       count(*) FILTER (star AND NOT wide AND NOT incomplete) AS null_flag,
       count(*) FILTER (wide AND NOT star) AS negative_runtime
FROM judged
GROUP BY region_code
