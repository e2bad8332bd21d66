-- The ten hashtags carried by the most loaded tweets per UTC day.
WITH t AS (SELECT id, created_at FROM ({_loaded_tweet_rows})),
daily AS (
  SELECT CAST(t.created_at AS DATE) AS day, h.hashtag, count(DISTINCT t.id) AS tweets
  FROM t JOIN ({tweet_hashtags_all}) h ON h.tweet_id = t.id GROUP BY 1, 2
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY tweets DESC, hashtag) AS rank FROM daily
)
SELECT day, rank::INTEGER AS rank, hashtag, tweets FROM ranked WHERE rank <= 10
