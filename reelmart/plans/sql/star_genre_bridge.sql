-- One row per film and genre.
SELECT tconst, genre_name FROM films JOIN movie_genres USING (tconst)
