SELECT * FROM films_rebuilt
