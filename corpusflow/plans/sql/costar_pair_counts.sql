-- Theatrical films shared by each unordered pair of different actors.
WITH c AS (SELECT actor, title, CASE WHEN year = -1 THEN NULL ELSE year END AS year, NULLIF(title_no, 'null') AS title_no, kind, NULLIF(episode, 'null') AS episode, CASE WHEN billing = -1 THEN NULL ELSE billing END AS billing, NULLIF(role, 'null') AS role FROM film_credits),
d AS (SELECT DISTINCT title, year, title_no, actor FROM c WHERE kind = 'THEATRICAL_MOVIE')
SELECT a.actor AS actor_hi, b.actor AS actor_lo, count(*)::BIGINT AS films
FROM d a JOIN d b ON a.title = b.title AND a.year IS NOT DISTINCT FROM b.year
  AND a.title_no IS NOT DISTINCT FROM b.title_no AND a.actor > b.actor
GROUP BY 1, 2
