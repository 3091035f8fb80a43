-- All actors of each theatrical film, sorted, repeats kept.
WITH c AS (SELECT actor, title, CASE WHEN year = -1 THEN NULL ELSE year END AS year, NULLIF(title_no, 'null') AS title_no, kind, NULLIF(episode, 'null') AS episode, CASE WHEN billing = -1 THEN NULL ELSE billing END AS billing, NULLIF(role, 'null') AS role FROM film_credits)
SELECT title, year, title_no, list_sort(list(actor)) AS actors FROM c WHERE kind = 'THEATRICAL_MOVIE' GROUP BY title, year, title_no
