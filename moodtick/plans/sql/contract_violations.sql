-- Rows breaking each staging not-null rule, and symbols longer than four code points.
WITH t AS (
  SELECT count(*) FILTER (WHERE id IS NULL) AS tweet_id, count(*) FILTER (WHERE text IS NULL) AS text,
         count(*) FILTER (WHERE created_at IS NULL) AS created_at, count(*) FILTER (WHERE source IS NULL) AS source,
         count(*) FILTER (WHERE public_metrics.retweet_count IS NULL) AS retweets,
         count(*) FILTER (WHERE public_metrics.reply_count IS NULL) AS replies,
         count(*) FILTER (WHERE public_metrics.like_count IS NULL) AS likes,
         count(*) FILTER (WHERE public_metrics.quote_count IS NULL) AS quote_count
  FROM tweets
), p AS (
  SELECT count(*) FILTER (WHERE id IS NULL) AS reddit_post_id, count(*) FILTER (WHERE created_utc IS NULL) AS created_utc,
         count(*) FILTER (WHERE author IS NULL) AS author, count(*) FILTER (WHERE title IS NULL) AS title
  FROM forum_posts
), m AS (
  SELECT count(*) FILTER (WHERE symbol IS NULL) AS symbol, count(*) FILTER (WHERE length(symbol) > 4) AS long_symbol
  FROM ({load_listings})
)
SELECT 'staged_tweets' AS source, 'not_null:tweet_id' AS rule, tweet_id AS violations FROM t
UNION ALL SELECT 'staged_tweets', 'not_null:text', text FROM t
UNION ALL SELECT 'staged_tweets', 'not_null:clean_text', text FROM t
UNION ALL SELECT 'staged_tweets', 'not_null:created_at', created_at FROM t
UNION ALL SELECT 'staged_tweets', 'not_null:source', source FROM t
UNION ALL SELECT 'staged_tweets', 'not_null:retweets', retweets FROM t
UNION ALL SELECT 'staged_tweets', 'not_null:replies', replies FROM t
UNION ALL SELECT 'staged_tweets', 'not_null:likes', likes FROM t
UNION ALL SELECT 'staged_tweets', 'not_null:quote_count', quote_count FROM t
UNION ALL SELECT 'staged_posts', 'not_null:reddit_post_id', reddit_post_id FROM p
UNION ALL SELECT 'staged_posts', 'not_null:created_utc', created_utc FROM p
UNION ALL SELECT 'staged_posts', 'not_null:author', author FROM p
UNION ALL SELECT 'staged_posts', 'not_null:title', title FROM p
UNION ALL SELECT 'staged_posts', 'not_null:neu', title FROM p
UNION ALL SELECT 'staged_posts', 'not_null:pos', title FROM p
UNION ALL SELECT 'staged_posts', 'not_null:neg', title FROM p
UNION ALL SELECT 'staged_posts', 'not_null:compound', title FROM p
UNION ALL SELECT 'market', 'not_null:symbol', symbol FROM m
UNION ALL SELECT 'market', 'max_length_4:symbol', long_symbol FROM m
