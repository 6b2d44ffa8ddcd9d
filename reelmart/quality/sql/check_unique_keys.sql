-- Keys held by two or more rows; a key with a null conflicts with none.
SELECT * FROM (
    SELECT 'basics_key' AS rule_name, tconst AS key_text, CAST(NULL AS INT) AS key_number,
           count(*) AS copies, count(DISTINCT t) AS distinct_rows
    FROM title_basics t WHERE tconst IS NOT NULL GROUP BY ALL
    UNION ALL SELECT 'ratings_key', tconst, NULL, count(*), count(DISTINCT t)
    FROM title_ratings t WHERE tconst IS NOT NULL GROUP BY ALL
    UNION ALL SELECT 'akas_key', titleid, ordering, count(*), count(DISTINCT t)
    FROM title_akas t WHERE titleid IS NOT NULL AND ordering IS NOT NULL GROUP BY ALL
    UNION ALL SELECT 'name_year', primarytitle, startyear, count(*), count(DISTINCT t)
    FROM title_basics t WHERE primarytitle IS NOT NULL AND startyear IS NOT NULL GROUP BY ALL
)
WHERE copies > 1
