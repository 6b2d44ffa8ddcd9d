-- One fact per version of a film.
SELECT tconst, region_code, language_code, year, decade, is_original_title FROM versions
