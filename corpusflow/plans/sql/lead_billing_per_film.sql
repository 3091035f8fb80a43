-- The smallest billing of each theatrical film and the distinct actors holding it.
WITH c AS (SELECT actor, title, CASE WHEN year = -1 THEN NULL ELSE year END AS year, NULLIF(title_no, 'null') AS title_no, kind, NULLIF(episode, 'null') AS episode, CASE WHEN billing = -1 THEN NULL ELSE billing END AS billing, NULLIF(role, 'null') AS role FROM film_credits),
t AS (SELECT * FROM c WHERE kind = 'THEATRICAL_MOVIE' AND billing IS NOT NULL),
m AS (SELECT title, year, title_no, min(billing) AS billing FROM t GROUP BY ALL)
SELECT m.title, m.year, m.title_no, m.billing, list_sort(list(DISTINCT t.actor)) AS leads
FROM m JOIN t ON t.title = m.title AND t.year IS NOT DISTINCT FROM m.year
  AND t.title_no IS NOT DISTINCT FROM m.title_no AND t.billing = m.billing
GROUP BY ALL
