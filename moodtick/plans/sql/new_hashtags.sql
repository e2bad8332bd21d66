-- First-tag rows of the latest run whose tweet id has no earlier hashtag row.
WITH run AS (SELECT max(date_trunc('hour', fetched_at)) AS r FROM tweets),
earlier_first AS (
  SELECT id, entities FROM (
    SELECT t.id, t.entities, row_number() OVER (PARTITION BY t.id ORDER BY t.fetched_at, t.text NULLS LAST) AS rn
    FROM tweets t, run WHERE date_trunc('hour', t.fetched_at) < run.r
  ) WHERE rn = 1 AND entities.hashtags[1].tag IS NOT NULL
),
staged AS (
  SELECT t.id, t.entities.hashtags[1].tag AS hashtag FROM tweets t, run
  WHERE date_trunc('hour', t.fetched_at) = run.r AND t.entities.hashtags[1].tag IS NOT NULL
)
SELECT id AS tweet_id, hashtag FROM staged s WHERE NOT EXISTS (SELECT 1 FROM earlier_first e WHERE e.id = s.id)
