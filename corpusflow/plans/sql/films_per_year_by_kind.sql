-- Distinct productions and credits per release year and kind.
WITH c AS (SELECT actor, title, CASE WHEN year = -1 THEN NULL ELSE year END AS year, NULLIF(title_no, 'null') AS title_no, kind, NULLIF(episode, 'null') AS episode, CASE WHEN billing = -1 THEN NULL ELSE billing END AS billing, NULLIF(role, 'null') AS role FROM film_credits),
f AS (SELECT year, kind, title, title_no, count(*) AS c FROM c GROUP BY ALL)
SELECT year, kind, count(*)::BIGINT AS productions, sum(c)::BIGINT AS credits FROM f GROUP BY year, kind
