-- Real tag occurrences per trimmed, lower-cased language label.
WITH t AS (SELECT lower(regexp_replace(language, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS language,
                  regexp_replace(coalesce(keywords, 'null') || ',' || coalesce(categories, 'null'), ' *,[ ,]*$', '') AS s
           FROM articles),
x AS (SELECT language, unnest(CASE WHEN s = '' THEN []::VARCHAR[] ELSE string_split_regex(s, ' *, *') END) AS tag FROM t)
SELECT language, tag, count(*)::BIGINT AS n FROM x WHERE tag <> '' AND tag <> 'null' GROUP BY language, tag
