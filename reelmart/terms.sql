-- Terms shared by the SQL definitions of the queries (DuckDB).
WITH movies AS (
    SELECT * FROM title_basics WHERE titletype = 'movie'
),
movie_versions AS (
    SELECT * FROM title_akas JOIN movies ON titleid = tconst
),
movie_genres AS (
    SELECT DISTINCT tconst, unnest(string_split(genres, ',')) AS genre_name FROM movies WHERE genres NOT IN ('', '\N')
),
films AS (
    SELECT *,
           CASE WHEN startyear >= 0 THEN startyear ELSE -1 END AS year,
           CASE WHEN startyear >= 0 THEN startyear // 10 * 10 ELSE -1 END AS decade
    FROM movies
    WHERE coalesce(runtimeminutes, 0) >= 0
),
versions AS (
    SELECT tconst, title, originaltitle, year, decade,
           coalesce(nullif(region, '\N'), 'UNK') AS region_code,
           coalesce(nullif(language, '\N'), 'UNK') AS language_code,
           coalesce(isoriginaltitle, false) AS is_original_title
    FROM title_akas JOIN films ON titleid = tconst
),
localized AS (
    SELECT * FROM versions WHERE NOT is_original_title
),
markets AS (
    SELECT DISTINCT tconst, region_code FROM localized WHERE region_code <> 'UNK'
),
ratings AS (
    SELECT tconst, CAST(round(averagerating, 1) AS DECIMAL(3,1)) AS average_rating, numvotes AS num_votes
    FROM title_ratings
),
film_totals AS (
    SELECT films.*, average_rating, num_votes,
           (SELECT count(*) FROM versions WHERE versions.tconst = films.tconst) AS all_versions,
           (SELECT count(*) FROM localized WHERE localized.tconst = films.tconst) AS localized_versions,
           (SELECT count(*) FROM markets WHERE markets.tconst = films.tconst) AS market_count
    FROM films LEFT JOIN ratings USING (tconst)
),
-- The reserved-key model's members. Each mention of a value carries the number of rows that it makes use it.
reserved_mentions AS (
    SELECT unnest(['region', 'language', 'genre', 'time']) AS dim_name,
           'Unknown' AS member_code, NULL AS year, 0 AS uses
    UNION ALL SELECT 'genre', genre_name, NULL, 0 FROM movie_genres
    UNION ALL SELECT 'time', CAST(startyear AS TEXT), startyear, 0 FROM movies WHERE startyear IS NOT NULL
    UNION ALL SELECT 'region', coalesce(nullif(region, '\N'), 'Unknown'), NULL, 1 FROM movie_versions
    UNION ALL SELECT 'language', coalesce(nullif(language, '\N'), 'Unknown'), NULL, 1 FROM movie_versions
    UNION ALL SELECT 'time', coalesce(CAST(startyear AS TEXT), 'Unknown'), startyear, 1 FROM movie_versions
    UNION ALL SELECT 'genre', genre_name, NULL, 1 FROM movie_versions JOIN movie_genres USING (tconst)
),
reserved_members AS (
    SELECT dim_name, member_code,
           CASE WHEN member_code = 'Unknown' THEN -1
                ELSE row_number() OVER (PARTITION BY dim_name, member_code = 'Unknown' ORDER BY year, member_code)
           END AS member_id,
           CAST(trunc(year / 10) * 10 AS INT) AS decade, CAST(sum(uses) AS BIGINT) AS used_by
    FROM reserved_mentions
    GROUP BY dim_name, member_code, year
),
version_events AS (
    SELECT DISTINCT * FROM akas_feed
),
valid_readings AS (
    SELECT DISTINCT * FROM ratings_feed WHERE averagerating BETWEEN 1 AND 10 AND numvotes >= 0
),
newest_readings AS (
    SELECT * FROM valid_readings
    QUALIFY row_number() OVER (PARTITION BY tconst ORDER BY observed_at DESC, reading_id DESC) = 1
),
valid_changes AS (
    SELECT DISTINCT * FROM basics_changes WHERE tconst IS NOT NULL AND change_type IN ('upsert', 'delete')
),
last_changes AS (
    SELECT * FROM valid_changes
    QUALIFY row_number() OVER (PARTITION BY tconst ORDER BY changed_at DESC, change_id DESC) = 1
),
titles_after AS (
    SELECT *, CAST(NULL AS BIGINT) AS last_change_id
    FROM title_basics WHERE tconst NOT IN (SELECT tconst FROM last_changes)
    UNION ALL
    SELECT * EXCLUDE (change_id, changed_at, received_at, change_type), change_id
    FROM last_changes WHERE change_type = 'upsert'
),
ratings_after AS (
    SELECT * FROM title_ratings WHERE tconst NOT IN (SELECT tconst FROM newest_readings)
    UNION ALL
    SELECT tconst, averagerating, numvotes FROM newest_readings
),
version_batches AS (
    SELECT 1 AS batch_no, * FROM title_akas
    UNION ALL
    SELECT 2, * EXCLUDE (event_id, added_at, received_at) FROM version_events
),
films_after AS (
    SELECT tconst, primarytitle AS primary_title, runtimeminutes AS runtime_minutes, startyear, genres,
           CAST(round(averagerating, 1) AS DECIMAL(3,1)) AS average_rating, numvotes AS num_votes,
           CAST(count(titleid) AS INT) AS localization_count,
           CAST(count(DISTINCT region) AS INT) AS num_regions,
           CAST(count(DISTINCT language) AS INT) AS num_languages
    FROM titles_after LEFT JOIN ratings_after USING (tconst) LEFT JOIN version_batches ON titleid = tconst
    WHERE titletype = 'movie' AND coalesce(runtimeminutes, 0) >= 0
    GROUP BY ALL
),
-- What a full rebuild from the source and all three feeds would store.
films_rebuilt AS (
    SELECT tconst, primary_title, average_rating, num_votes, localization_count, num_regions,
           CAST(localization_count AS BIGINT) AS fact_rows,
           CASE WHEN genres NOT IN ('', '\N') THEN len(list_distinct(string_split(genres, ',')))
                ELSE 0 END AS bridge_rows,
           CASE WHEN localization_count = 0 THEN NULL WHEN startyear >= 0 THEN startyear ELSE -1 END AS fact_year
    FROM films_after
),
-- A delivery's lines. One letter per field gives its type: text, integer, boolean or decimal.
split_lines AS (
    SELECT *, string_split(line_text, chr(9)) AS fields
    FROM dump_lines
    JOIN (VALUES ('akas', 'titttttb'), ('basics', 'ttttbiiit'), ('ratings', 'tdi'))
        AS formats(dataset, kinds) USING (dataset)
),
unreadable_fields AS (
    SELECT line_id, CAST(min(field_no) AS INT) AS field_no
    FROM (SELECT line_id, kinds, unnest(fields) AS field, generate_subscripts(fields, 1) AS field_no
          FROM split_lines WHERE len(fields) = len(kinds))
    WHERE field <> '\N' AND NOT CASE kinds[field_no]
        WHEN 'i' THEN regexp_full_match(field, '[+-]?[0-9]+') AND TRY_CAST(field AS INT) IS NOT NULL
        WHEN 'b' THEN lower(field) IN ('1', 't', 'true', '0', 'f', 'false')
        WHEN 'd' THEN regexp_full_match(field, '[+-]?[0-9]{1,20}(\.[0-9]{1,18})?')
        ELSE true END
    GROUP BY line_id
),
judged_lines AS (
    SELECT *, CASE WHEN len(fields) <> len(kinds) THEN 'field_count'
                   WHEN field_no IS NOT NULL THEN 'bad_value'
                   WHEN dataset = 'akas' THEN NULL
                   WHEN fields[1] = '\N' THEN 'null_key'
                   WHEN line_id > min(line_id) FILTER (len(fields) = len(kinds) AND field_no IS NULL)
                                  OVER (PARTITION BY dataset, fields[1]) THEN 'duplicate_key' END AS reason
    FROM split_lines LEFT JOIN unreadable_fields USING (line_id)
),
unescaped_lines AS (
    SELECT line_id, dataset, file_name, line_no, reason,
           [CASE field WHEN '\N' THEN NULL WHEN '' THEN '' ELSE array_to_string(
               [CASE piece WHEN '\b' THEN chr(8) WHEN '\f' THEN chr(12) WHEN '\n' THEN chr(10)
                           WHEN '\r' THEN chr(13) WHEN '\t' THEN chr(9) WHEN '\v' THEN chr(11) ELSE right(piece, 1) END
                FOR piece IN regexp_extract_all(field, '(?s)\\.|.')], '') END
            FOR field IN fields] AS value
    FROM judged_lines
),
-- A title file is also refused for a key that is another spelling of an earlier one.
decoded_lines AS (
    SELECT *, bool_or(reason IS NOT NULL OR respelt) OVER (PARTITION BY dataset, file_name) AS refused
    FROM (SELECT *, dataset = 'basics' AND line_id > min(line_id) FILTER (reason IS NULL)
                                                     OVER (PARTITION BY dataset, value[1]) AS respelt
          FROM unescaped_lines)
),
loaded_lines AS (
    SELECT * FROM decoded_lines WHERE NOT refused
),
loaded_akas AS (
    SELECT value[1] AS titleid, TRY_CAST(value[2] AS INT) AS ordering, value[3] AS title, value[4] AS region,
           value[5] AS language, value[6] AS types, value[7] AS attributes,
           TRY_CAST(value[8] AS BOOLEAN) AS isoriginaltitle
    FROM loaded_lines WHERE dataset = 'akas'
),
loaded_basics AS (
    SELECT value[1] AS tconst, value[2] AS titletype, value[3] AS primarytitle, value[4] AS originaltitle,
           TRY_CAST(value[5] AS BOOLEAN) AS isadult, TRY_CAST(value[6] AS INT) AS startyear,
           TRY_CAST(value[7] AS INT) AS endyear,
           TRY_CAST(value[8] AS INT) AS runtimeminutes, value[9] AS genres
    FROM loaded_lines WHERE dataset = 'basics'
)
