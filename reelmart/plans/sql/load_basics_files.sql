-- The lines of the title files that have no bad line, decoded.
SELECT * FROM loaded_basics
