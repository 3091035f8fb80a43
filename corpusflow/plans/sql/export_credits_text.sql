-- Credits as tab-separated lines with -1 and null placeholders.
WITH c AS (SELECT actor, title, CASE WHEN year = -1 THEN NULL ELSE year END AS year, NULLIF(title_no, 'null') AS title_no, kind, NULLIF(episode, 'null') AS episode, CASE WHEN billing = -1 THEN NULL ELSE billing END AS billing, NULLIF(role, 'null') AS role FROM film_credits)
SELECT concat_ws(chr(9), actor, title, coalesce(CAST(year AS VARCHAR), '-1'), coalesce(title_no, 'null'), kind,
  coalesce(episode, 'null'), coalesce(CAST(billing AS VARCHAR), '-1'), coalesce(role, 'null')) AS line FROM c
