-- By brute force: the transitive closure of all pairs that share a year and a name.
WITH RECURSIVE names AS (
    SELECT DISTINCT tconst, year, lower(trim(name, ' ')) AS name
    FROM (SELECT tconst, year, unnest([primarytitle, originaltitle]) AS name FROM films
          UNION ALL SELECT tconst, year, title FROM versions)
    WHERE year >= 0 AND trim(name, ' ') <> ''
),
links AS (
    SELECT DISTINCT a.tconst, b.tconst AS other FROM names a JOIN names b USING (year, name) WHERE a.tconst <> b.tconst
),
reach AS (
    SELECT * FROM links
    UNION
    SELECT reach.tconst, links.other FROM reach JOIN links ON reach.other = links.tconst
)
SELECT tconst, min(other) AS group_id, count(*) AS group_size FROM reach GROUP BY tconst
