-- Rows of the latest run whose id no earlier run loaded; repeats in the run kept.
WITH run AS (SELECT max(date_trunc('hour', fetched_at)) AS r FROM tweets),
earlier AS (
  SELECT DISTINCT id FROM tweets, run
  WHERE date_trunc('hour', fetched_at) < run.r AND text IS NOT NULL AND source IS NOT NULL
    AND public_metrics IS NOT NULL
)
SELECT t.id AS tweet_id, t.text, t.fetched_at, t.public_metrics.retweet_count AS retweets
FROM tweets t, run
WHERE date_trunc('hour', t.fetched_at) = run.r AND NOT EXISTS (SELECT 1 FROM earlier e WHERE e.id = t.id)
