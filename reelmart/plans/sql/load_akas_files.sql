-- The lines of the version files that have no bad line, decoded.
SELECT * FROM loaded_akas
