-- Both batches numbered in the order of all their columns.
SELECT row_number() OVER (
           ORDER BY batch_no, titleid NULLS FIRST, ordering NULLS FIRST, title NULLS FIRST, region NULLS FIRST,
                    language NULLS FIRST, types NULLS FIRST, attributes NULLS FIRST, isoriginaltitle NULLS FIRST
       ) AS version_id, *
FROM version_batches
