-- Distinct (posting time, first hashtag) pairs over loaded tweets, with tweet counts.
SELECT t.created_at, h.hashtag, count(*) AS tweets
FROM ({_loaded_tweet_rows}) t JOIN ({tweet_hashtags}) h ON h.tweet_id = t.id
GROUP BY 1, 2
