-- The 100 newest distinct CoinChatter posts of the last 24 hours, each from its latest fetch.
WITH c AS (
  SELECT * FROM forum_posts
  WHERE lower(subreddit) = 'coinchatter' AND created_utc > (SELECT max(created_utc) FROM forum_posts) - 86400
), l AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, score DESC) AS rn FROM c
)
SELECT id AS reddit_post_id, author, title, make_timestamptz(created_utc * 1000000) AS created_utc, score
FROM l WHERE rn = 1 ORDER BY created_utc DESC, id LIMIT 100
