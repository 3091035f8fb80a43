-- First and last credited year, credits and distinct productions of each actor.
WITH c AS (SELECT actor, title, CASE WHEN year = -1 THEN NULL ELSE year END AS year, NULLIF(title_no, 'null') AS title_no, kind, NULLIF(episode, 'null') AS episode, CASE WHEN billing = -1 THEN NULL ELSE billing END AS billing, NULLIF(role, 'null') AS role FROM film_credits),
f AS (SELECT actor, title, year, title_no, kind, count(*) AS c FROM c GROUP BY ALL)
SELECT actor, min(year) AS first_year, max(year) AS last_year, sum(c)::BIGINT AS credits, count(*)::BIGINT AS productions
FROM f GROUP BY actor
