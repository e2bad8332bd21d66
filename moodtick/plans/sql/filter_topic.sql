-- Landed tweet rows tagged #bitcoin or #BTC in any case; the first matching tag as typed.
WITH m AS (
  SELECT id, created_at, fetched_at,
         [h.tag FOR h IN entities.hashtags IF lower(h.tag) IN ('bitcoin', 'btc')] AS hits
  FROM tweets
)
SELECT id AS tweet_id, created_at, fetched_at, hits[1] AS matched FROM m WHERE len(hits) > 0
