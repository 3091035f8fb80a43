-- Tag occurrences per publication year and month (rows with no usable month left out).
WITH t AS (SELECT CASE WHEN published IS NOT NULL AND strpos(published, '-') > 0 AND length(published) > strpos(published, '-') THEN array_to_string(list_slice(string_split(published, '-'), 1, 2), '-') END AS year_month, regexp_replace(coalesce(keywords, 'null') || ',' || coalesce(categories, 'null'), ' *,[ ,]*$', '') AS s FROM articles),
x AS (SELECT year_month, unnest(CASE WHEN s = '' THEN []::VARCHAR[] ELSE string_split_regex(s, ' *, *') END) AS tag FROM t WHERE year_month IS NOT NULL)
SELECT year_month, tag, count(*)::BIGINT AS n FROM x GROUP BY year_month, tag
