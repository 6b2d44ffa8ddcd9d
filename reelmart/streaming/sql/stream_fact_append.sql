-- One fact per event of a film.
SELECT event_id, tconst, coalesce(nullif(region, '\N'), 'UNK') AS region_code,
       coalesce(nullif(language, '\N'), 'UNK') AS language_code, year,
       coalesce(isoriginaltitle, false) AS is_original_title
FROM version_events JOIN films ON titleid = tconst
