-- Rows and distinct articles per author and publication month.
WITH t AS (SELECT author, article_id, CASE WHEN published IS NOT NULL AND strpos(published, '-') > 0 AND length(published) > strpos(published, '-') THEN array_to_string(list_slice(string_split(published, '-'), 1, 2), '-') END AS year_month FROM articles)
SELECT author, year_month, count(*)::BIGINT AS n_rows, count(DISTINCT article_id)::BIGINT AS articles
FROM t WHERE year_month IS NOT NULL GROUP BY author, year_month
