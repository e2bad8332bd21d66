-- Each tweet id's first-landed row (earliest fetch, then smallest text).
SELECT id, entities FROM (
  SELECT id, entities, row_number() OVER (PARTITION BY id ORDER BY fetched_at, text NULLS LAST) AS rn FROM tweets
) WHERE rn = 1
