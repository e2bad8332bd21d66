-- Loaded tweets posted at or after one hour before the newest loaded tweet.
WITH t AS (SELECT id, created_at FROM ({_loaded_tweet_rows}))
SELECT id AS tweet_id, created_at FROM t WHERE created_at >= (SELECT max(created_at) FROM t) - INTERVAL 1 HOUR
