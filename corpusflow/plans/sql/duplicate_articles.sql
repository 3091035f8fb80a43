-- Articles stored in more than one row.
SELECT article_id, count(*)::BIGINT AS copies, count(DISTINCT fetched_at)::BIGINT AS versions,
       min(fetched_at) AS first_fetched, max(fetched_at) AS last_fetched
FROM articles GROUP BY article_id HAVING count(*) > 1
