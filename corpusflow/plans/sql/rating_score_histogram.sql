-- Rated titles, votes and vote-weighted score per whole-number score band.
WITH d AS (SELECT dump_file, line_no, line FROM ratings_dump WHERE line_no > 296),
b AS (SELECT dump_file, min(line_no) AS brk FROM d WHERE length(line) < 33 GROUP BY dump_file),
k AS (SELECT d.* FROM d LEFT JOIN b USING (dump_file) WHERE (b.brk IS NULL OR d.line_no < b.brk) AND length(d.line) >= 33),
c AS (SELECT trim(substr(line, 18, 8)) AS v, trim(substr(line, 27, 5)) AS s FROM k),
r AS (SELECT CAST(v AS INTEGER) AS votes, CAST(s AS DOUBLE) AS score FROM c
      WHERE regexp_full_match(v, '[+-]?[0-9]+') AND TRY_CAST(v AS INTEGER) IS NOT NULL AND regexp_full_match(s, '[+-]?[0-9]+(\.[0-9]+)?'))
SELECT CAST(floor(score) AS INTEGER) AS band, count(*)::BIGINT AS titles, sum(votes)::BIGINT AS votes,
       CASE WHEN sum(votes) = 0 THEN NULL ELSE sum(score * votes) / sum(votes) END AS weighted_score
FROM r GROUP BY 1
