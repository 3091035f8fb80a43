-- Tag occurrences per author over both tag fields.
WITH t AS (SELECT author, regexp_replace(coalesce(keywords, 'null') || ',' || coalesce(categories, 'null'), ' *,[ ,]*$', '') AS s FROM articles),
x AS (SELECT author, unnest(CASE WHEN s = '' THEN []::VARCHAR[] ELSE string_split_regex(s, ' *, *') END) AS tag FROM t)
SELECT author, tag, count(*)::BIGINT AS n FROM x GROUP BY author, tag
