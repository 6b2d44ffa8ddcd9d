-- Each title as its last change left it.
SELECT * FROM titles_after
