-- One row per version of a movie and genre.
SELECT tconst, genre_name FROM movie_versions JOIN movie_genres USING (tconst)
