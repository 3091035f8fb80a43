-- Per actor with a rated theatrical film: rated films, their votes and vote-weighted score.
WITH c AS (SELECT DISTINCT actor, title, CASE WHEN year = -1 THEN NULL ELSE year END AS year, NULLIF(title_no, 'null') AS title_no
           FROM film_credits WHERE kind = 'THEATRICAL_MOVIE'),
f AS (SELECT actor, title || ' (' || coalesce(CAST(year AS VARCHAR), '????') || coalesce('/' || title_no, '') || ')' AS credit_title FROM c),
d AS (SELECT dump_file, line_no, line FROM ratings_dump WHERE line_no > 296),
b AS (SELECT dump_file, min(line_no) AS brk FROM d WHERE length(line) < 33 GROUP BY dump_file),
k AS (SELECT d.* FROM d LEFT JOIN b USING (dump_file) WHERE (b.brk IS NULL OR d.line_no < b.brk) AND length(d.line) >= 33),
cut AS (SELECT dump_file, line_no, trim(substr(line, 18, 8)) AS v, trim(substr(line, 27, 5)) AS s, trim(substr(line, 33)) AS title FROM k),
r AS (SELECT dump_file, line_no, CAST(v AS INTEGER) AS votes, CAST(s AS DOUBLE) AS score, title FROM cut
      WHERE regexp_full_match(v, '[+-]?[0-9]+') AND TRY_CAST(v AS INTEGER) IS NOT NULL AND regexp_full_match(s, '[+-]?[0-9]+(\.[0-9]+)?')),
best AS (SELECT title, votes, score FROM (
           SELECT *, row_number() OVER (PARTITION BY title ORDER BY votes DESC, dump_file, line_no) AS rn FROM r) WHERE rn = 1),
m AS (SELECT f.actor, best.votes::BIGINT AS votes, best.score FROM f JOIN best ON best.title = f.credit_title)
SELECT actor, count(*)::BIGINT AS rated_films, sum(votes)::BIGINT AS votes,
       CASE WHEN sum(votes) = 0 THEN NULL ELSE sum(score * votes) / sum(votes) END AS weighted_score
FROM m GROUP BY actor
