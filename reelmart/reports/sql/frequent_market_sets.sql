-- Each level extends every film's frequent sets by one later market of that film.
WITH twos AS (
    SELECT a.tconst, [a.region_code, b.region_code] AS regions
    FROM markets a JOIN markets b ON a.tconst = b.tconst AND a.region_code < b.region_code
    QUALIFY 50 * count(*) OVER (PARTITION BY regions) >= (SELECT count(DISTINCT tconst) FROM markets)
),
threes AS (
    SELECT tconst, list_append(twos.regions, region_code) AS grown
    FROM twos JOIN markets USING (tconst) WHERE region_code > regions[2]
    QUALIFY 50 * count(*) OVER (PARTITION BY grown) >= (SELECT count(DISTINCT tconst) FROM markets)
),
fours AS (
    SELECT tconst, list_append(grown, region_code) AS regions
    FROM threes JOIN markets USING (tconst) WHERE region_code > grown[3]
    QUALIFY 50 * count(*) OVER (PARTITION BY regions) >= (SELECT count(DISTINCT tconst) FROM markets)
)
SELECT regions, CAST(len(regions) AS INT) AS set_size, count(*) AS films,
       count(*) / (SELECT count(DISTINCT tconst) FROM markets) AS support
FROM (FROM twos UNION ALL FROM threes UNION ALL FROM fours)
GROUP BY regions
