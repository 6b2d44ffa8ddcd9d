-- Every row of the star as a line of text, with codes in place of ids.
WITH titles AS (
    SELECT tconst, primarytitle, titletype, runtimeminutes, average_rating, num_votes,
           count(titleid) AS all_versions, count(DISTINCT region) AS regions, count(DISTINCT language) AS languages
    FROM films LEFT JOIN ratings USING (tconst) LEFT JOIN title_akas ON titleid = tconst
    GROUP BY ALL
),
exported(table_name, fields) AS (
    VALUES ('dim_region', ['UNK']), ('dim_language', ['UNK']), ('dim_genre', ['Unknown']), ('dim_time', ['-1', '-1'])
    UNION SELECT 'dim_region', [region] FROM movie_versions WHERE region <> '\N'
    UNION SELECT 'dim_language', [language] FROM movie_versions WHERE language <> '\N'
    UNION SELECT 'dim_genre', [genre_name] FROM movie_genres
    UNION SELECT 'dim_time', [startyear, startyear // 10 * 10]::TEXT[] FROM movies WHERE startyear >= 0
    UNION ALL
    SELECT 'dim_title', [tconst, primarytitle, titletype, runtimeminutes::TEXT, average_rating::TEXT]
                        || [num_votes, all_versions, regions, languages]::TEXT[]
    FROM titles
    UNION ALL
    SELECT 'bridge_title_genre', [tconst, genre_name] FROM films JOIN movie_genres USING (tconst)
    UNION ALL
    SELECT 'fact_film_version', [tconst, region_code, language_code, year::TEXT, if(is_original_title, 't', 'f')]
    FROM versions
)
SELECT table_name, array_to_string(
    [coalesce(replace(replace(replace(replace(field, '\', '\\'), chr(9), '\t'), chr(10), '\n'), chr(13), '\r'), '\N')
     FOR field IN fields], chr(9)) AS resolved_text
FROM exported
