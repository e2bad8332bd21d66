-- Each valid tweet id's first-landed row: earliest fetch, then smallest text and retweet count.
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at, text, public_metrics.retweet_count) AS rn
  FROM tweets
  WHERE text IS NOT NULL AND source IS NOT NULL AND public_metrics IS NOT NULL
) WHERE rn = 1
