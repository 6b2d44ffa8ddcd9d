-- Shares are of all the language's genres, not only the three shown.
SELECT language_code,
       CAST(row_number() OVER (PARTITION BY language_code ORDER BY count(*) DESC, genre_name) AS INT) AS genre_rank,
       genre_name, count(*) AS adaptation_count, count(*) / sum(count(*)) OVER (PARTITION BY language_code) AS share
FROM localized JOIN movie_genres USING (tconst)
WHERE language_code <> 'UNK' AND genre_name <> 'Unknown'
GROUP BY language_code, genre_name
QUALIFY genre_rank <= 3
