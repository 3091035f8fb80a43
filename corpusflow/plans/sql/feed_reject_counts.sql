-- Rejected feed lines per file and reason; the first failing rule names the reason.
WITH l AS (SELECT feed_file, regexp_replace(line, '\r$', '') AS line FROM article_feed),
f AS (SELECT feed_file, line, string_split(line, chr(9)) AS f FROM l),
r AS (
  SELECT feed_file, CASE
    WHEN line = '' THEN 'blank'
    WHEN len(f) < 14 THEN 'short'
    WHEN NOT regexp_full_match(f[1], '[0-9]+') OR TRY_CAST(f[1] AS BIGINT) IS NULL THEN 'bad_id'
    WHEN NOT (f[11] = '' OR (regexp_full_match(f[11], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
      AND try_strptime(f[11], '%Y-%m-%d %H:%M:%S') IS NOT NULL)) THEN 'bad_time'
  END AS reason FROM f)
SELECT feed_file, reason, count(*)::BIGINT AS lines FROM r WHERE reason IS NOT NULL GROUP BY ALL
