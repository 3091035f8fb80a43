-- Every fixed-width rating line after the preamble, also past short lines, bad numbers left out.
WITH k AS (SELECT dump_file, line_no, line FROM ratings_dump WHERE line_no > 296 AND length(line) >= 33),
c AS (SELECT dump_file, line_no, substr(line, 7, 10) AS distribution,
        trim(substr(line, 18, 8)) AS v, trim(substr(line, 27, 5)) AS s, trim(substr(line, 33)) AS title FROM k)
SELECT dump_file, line_no, distribution, CAST(v AS INTEGER) AS votes, CAST(s AS DOUBLE) AS score, title FROM c
WHERE regexp_full_match(v, '[+-]?[0-9]+') AND TRY_CAST(v AS INTEGER) IS NOT NULL AND regexp_full_match(s, '[+-]?[0-9]+(\.[0-9]+)?')
