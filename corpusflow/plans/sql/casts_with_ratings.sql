-- Each theatrical film's cast size with the votes and score of its best-voted rating line.
WITH c AS (SELECT title, CASE WHEN year = -1 THEN NULL ELSE year END AS year, NULLIF(title_no, 'null') AS title_no
           FROM film_credits WHERE kind = 'THEATRICAL_MOVIE'),
f AS (SELECT title, year, title_no, count(*)::BIGINT AS cast_size,
             title || ' (' || coalesce(CAST(year AS VARCHAR), '????') || coalesce('/' || title_no, '') || ')' AS credit_title
      FROM c GROUP BY title, year, title_no),
d AS (SELECT dump_file, line_no, line FROM ratings_dump WHERE line_no > 296),
b AS (SELECT dump_file, min(line_no) AS brk FROM d WHERE length(line) < 33 GROUP BY dump_file),
k AS (SELECT d.* FROM d LEFT JOIN b USING (dump_file) WHERE (b.brk IS NULL OR d.line_no < b.brk) AND length(d.line) >= 33),
cut AS (SELECT dump_file, line_no, trim(substr(line, 18, 8)) AS v, trim(substr(line, 27, 5)) AS s, trim(substr(line, 33)) AS title FROM k),
r AS (SELECT dump_file, line_no, CAST(v AS INTEGER) AS votes, CAST(s AS DOUBLE) AS score, title FROM cut
      WHERE regexp_full_match(v, '[+-]?[0-9]+') AND TRY_CAST(v AS INTEGER) IS NOT NULL AND regexp_full_match(s, '[+-]?[0-9]+(\.[0-9]+)?')),
m AS (SELECT f.title, f.year, f.title_no, f.cast_size, r.votes, r.score,
             row_number() OVER (PARTITION BY f.title, f.year, f.title_no ORDER BY r.votes DESC, r.dump_file, r.line_no) AS rn
      FROM f JOIN r ON r.title = f.credit_title)
SELECT title, year, title_no, cast_size, votes, score FROM m WHERE rn = 1
