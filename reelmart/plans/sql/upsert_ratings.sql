-- Each title's newest valid values, against its stored ones.
SELECT b.tconst, b.averagerating, b.numvotes,
       CASE WHEN a.tconst IS NULL THEN 'inserted'
            WHEN a.averagerating IS DISTINCT FROM b.averagerating
                 OR a.numvotes IS DISTINCT FROM b.numvotes THEN 'updated'
            ELSE 'kept' END AS outcome
FROM ratings_after b LEFT JOIN title_ratings a ON a.tconst = b.tconst
