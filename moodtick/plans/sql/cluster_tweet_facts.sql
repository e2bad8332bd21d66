-- Loaded tweets per UTC creation date with the first and last creation time.
SELECT CAST(created_at AS DATE) AS created_date, count(*) AS tweets,
       min(created_at) AS first_created_at, max(created_at) AS last_created_at
FROM ({_loaded_tweet_rows}) GROUP BY 1
