-- Distinct posting times per first hashtag in the hour before the newest loaded tweet, cumulative by day.
WITH t AS (SELECT id, created_at FROM ({_loaded_tweet_rows})),
pairs AS (
  SELECT DISTINCT t.created_at, h.hashtag FROM t JOIN ({tweet_hashtags}) h ON h.tweet_id = t.id
  WHERE t.created_at >= (SELECT max(created_at) FROM t) - INTERVAL 1 HOUR
)
SELECT created_at AS date_created, hashtag,
       count(*) OVER (PARTITION BY hashtag ORDER BY CAST(created_at AS DATE)
                      RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS count
FROM pairs
