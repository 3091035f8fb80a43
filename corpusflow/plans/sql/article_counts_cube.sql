-- Distinct documents per language label, source and publication month, with every total.
WITH d AS (SELECT DISTINCT ON (article_id, fetched_at) language, source, published FROM articles),
k AS (SELECT lower(regexp_replace(language, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS language, source,
             CASE WHEN published IS NOT NULL AND strpos(published, '-') > 0 AND length(published) > strpos(published, '-') THEN array_to_string(list_slice(string_split(published, '-'), 1, 2), '-') END AS year_month
      FROM d)
SELECT language, source, year_month, grouping(language) = 1 AS all_languages, grouping(source) = 1 AS all_sources,
       grouping(year_month) = 1 AS all_months, count(*)::BIGINT AS n
FROM k GROUP BY CUBE (language, source, year_month)
