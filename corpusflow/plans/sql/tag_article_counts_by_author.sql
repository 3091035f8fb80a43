-- Per author, rows whose clean tag set holds each tag.
WITH t AS (SELECT author, regexp_replace(coalesce(keywords, 'null') || ',' || coalesce(categories, 'null'), ' *,[ ,]*$', '') AS s FROM articles),
x AS (SELECT author, unnest(list_distinct(list_filter(CASE WHEN s = '' THEN []::VARCHAR[] ELSE string_split_regex(s, ' *, *') END, lambda x: x <> '' AND x <> 'null'))) AS tag FROM t)
SELECT author, tag, count(*)::BIGINT AS n FROM x GROUP BY author, tag
