-- Valid count-file entries ranked by count, then key.
WITH f AS (SELECT string_split(line, chr(9)) AS f FROM count_lines),
v AS (SELECT f[1] AS key, TRY_CAST(f[2] AS BIGINT) AS n FROM f
      WHERE len(f) >= 2 AND regexp_full_match(f[2], '[+-]?[0-9]+'))
SELECT row_number() OVER (ORDER BY n DESC, key)::BIGINT AS position, key, n FROM v WHERE n IS NOT NULL
