-- Share of each production kind among an actor's distinct productions.
WITH c AS (SELECT DISTINCT actor, kind, title, CASE WHEN year = -1 THEN NULL ELSE year END AS year, NULLIF(title_no, 'null') AS title_no
           FROM film_credits),
n AS (SELECT actor, kind, count(*)::BIGINT AS productions FROM c GROUP BY actor, kind)
SELECT actor, kind, productions, productions / sum(productions) OVER (PARTITION BY actor) AS share FROM n
