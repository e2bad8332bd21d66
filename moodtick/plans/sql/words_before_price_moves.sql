-- Odds of each term in tweets before an hour in which BTCUSDT rose, against those before one in which it fell.
WITH moves AS (
  SELECT open_time - INTERVAL 1 HOUR AS hour, close > open AS rising
  FROM ({load_candles}) WHERE symbol = 'BTCUSDT' AND close <> open
), told AS (
  SELECT id, rising, list_distinct(regexp_extract_all(lower(clean_text), '[\p{L}\p{Nd}][\p{L}\p{Nd}\p{M}]*')) AS terms
  FROM ({_loaded_tweet_rows}) LEFT JOIN ({clean_tweet_text}) USING (text)
  JOIN moves ON date_trunc('hour', created_at) = hour
), counted AS (
  SELECT term, count(*) FILTER (rising) AS rise_tweets, count(*) FILTER (NOT rising) AS fall_tweets
  FROM (SELECT rising, unnest(terms) AS term FROM told) GROUP BY term
), odds AS (
  SELECT term, rise_tweets, fall_tweets, rise_tweets + 0.5::DOUBLE AS a, (SELECT count(*) FROM told WHERE rising) - rise_tweets + 0.5::DOUBLE AS b,
         fall_tweets + 0.5::DOUBLE AS c, (SELECT count(*) FROM told WHERE NOT rising) - fall_tweets + 0.5::DOUBLE AS d
  FROM counted
)
SELECT term, rise_tweets, fall_tweets, round(ln(a * d / (b * c)), 6) AS log_odds,
       round(ln(a * d / (b * c)) / sqrt(1 / a + 1 / b + 1 / c + 1 / d), 6) AS z_score
FROM odds
