-- Runs 1 and 2 show the first batch of versions; run 3 shows both.
WITH runs AS (
    SELECT unnest([1, 2, 3]) AS run_no
),
seen AS (
    SELECT unnest(CASE batch_no WHEN 1 THEN [1, 2, 3] ELSE [3] END) AS seen_in, region, language, runtimeminutes
    FROM version_batches JOIN movies ON titleid = tconst
),
sizes AS (
    SELECT run_no,
           1 + count(DISTINCT region) FILTER (region NOT IN ('\N', 'UNK')) AS dim_region,
           1 + count(DISTINCT language) FILTER (language NOT IN ('\N', 'UNK')) AS dim_language,
           1 + (SELECT count(DISTINCT genre_name) FROM movie_genres WHERE genre_name <> 'Unknown') AS dim_genre,
           1 + (SELECT count(DISTINCT startyear) FROM movies WHERE startyear >= 0) AS dim_time,
           (SELECT count(*) FROM films) AS dim_title,
           (SELECT count(*) FROM films JOIN movie_genres USING (tconst)) AS bridge_title_genre,
           count(seen_in) FILTER (coalesce(runtimeminutes, 0) >= 0) AS fact_film_version
    FROM runs LEFT JOIN seen ON seen_in = run_no
    GROUP BY run_no
)
UNPIVOT sizes ON COLUMNS(* EXCLUDE run_no) INTO NAME table_name VALUE row_count
