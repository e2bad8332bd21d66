-- Post rows of forum CoinChatter (any case) created in the 24 hours before the newest post.
SELECT id, subreddit, created_utc, fetched_at
FROM forum_posts
WHERE lower(subreddit) = 'coinchatter'
  AND created_utc > (SELECT max(created_utc) FROM forum_posts) - 86400
