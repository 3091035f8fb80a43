-- One row per stop list and distinct entry.
SELECT DISTINCT list_name, unnest(CAST(json(body) AS VARCHAR[])) AS word FROM stopword_lists
