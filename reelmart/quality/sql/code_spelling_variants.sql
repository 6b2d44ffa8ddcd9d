WITH mentions AS (
    SELECT 'region' AS dim_name, region AS spelling FROM title_akas
    UNION ALL SELECT 'language', language FROM title_akas
    UNION ALL SELECT 'genre', unnest(list_distinct(string_split(genres, ',')))
              FROM title_basics WHERE genres NOT IN ('', '\N')
)
SELECT dim_name, spelling, count(*) AS uses,
       first(spelling) OVER alike AS usual_spelling, first(count(*)) OVER alike AS usual_uses
FROM mentions
WHERE spelling IS NOT NULL
GROUP BY dim_name, spelling
WINDOW alike AS (PARTITION BY dim_name, lower(trim(spelling, ' ')) ORDER BY count(*) DESC, spelling)
QUALIFY spelling <> usual_spelling
