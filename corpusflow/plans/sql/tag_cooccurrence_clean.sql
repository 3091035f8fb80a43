-- Rows whose set of distinct real tags holds both tags of a pair.
WITH t AS (SELECT regexp_replace(coalesce(keywords, 'null') || ',' || coalesce(categories, 'null'), ' *,[ ,]*$', '') AS s FROM articles),
l AS (SELECT list_sort(list_distinct(list_filter(CASE WHEN s = '' THEN []::VARCHAR[] ELSE string_split_regex(s, ' *, *') END, lambda x: x <> '' AND x <> 'null'))) AS l FROM t),
p AS (SELECT l, unnest(range(1, len(l) + 1)) AS i FROM l),
q AS (SELECT l[i] AS lo, unnest(list_slice(l, i + 1, len(l))) AS hi FROM p)
SELECT hi AS tag_hi, lo AS tag_lo, count(*)::BIGINT AS n FROM q GROUP BY 1, 2
