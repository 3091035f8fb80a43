-- Distinct episodes and actors of each series and mini-series.
WITH c AS (SELECT actor, title, CASE WHEN year = -1 THEN NULL ELSE year END AS year, NULLIF(title_no, 'null') AS title_no, kind, NULLIF(episode, 'null') AS episode, CASE WHEN billing = -1 THEN NULL ELSE billing END AS billing, NULLIF(role, 'null') AS role FROM film_credits)
SELECT title, year, title_no, kind, count(DISTINCT episode)::BIGINT AS episodes, count(DISTINCT actor)::BIGINT AS actors
FROM c WHERE kind IN ('TV_SERIES', 'TV_MINI_SERIES') GROUP BY title, year, title_no, kind
