-- The 100 newest distinct tweets by posting time, ties by numeric id descending.
WITH f AS (
  SELECT id, created_at, text,
         row_number() OVER (PARTITION BY id ORDER BY fetched_at, text NULLS LAST) AS rn
  FROM tweets
)
SELECT id AS tweet_id, created_at, text FROM f WHERE rn = 1
ORDER BY created_at DESC, CAST(id AS DECIMAL(20, 0)) DESC LIMIT 100
