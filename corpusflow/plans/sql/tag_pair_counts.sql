-- Unordered tag pairs at list positions i < j with i >= 1, 'null' tags left out.
WITH t AS (SELECT regexp_replace(coalesce(keywords, 'null') || ',' || coalesce(categories, 'null'), ' *,[ ,]*$', '') AS s FROM articles),
l AS (SELECT CASE WHEN s = '' THEN []::VARCHAR[] ELSE string_split_regex(s, ' *, *') END AS l FROM t),
p AS (SELECT l, unnest(range(2, len(l) + 1)) AS i FROM l),
q AS (SELECT l[i] AS a, unnest(list_slice(l, i + 1, len(l))) AS b FROM p)
SELECT greatest(a, b) AS tag_hi, least(a, b) AS tag_lo, count(*)::BIGINT AS n
FROM q WHERE a <> 'null' AND b <> 'null' GROUP BY 1, 2
