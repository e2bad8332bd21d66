-- Ranges of hours without a run, between the first and the last covered hour of each source and trading pair.
WITH covered AS (
  SELECT 'tweets' AS source_table, '' AS symbol, date_trunc('hour', fetched_at) AS hour FROM tweets
  UNION SELECT 'forum_posts', '', date_trunc('hour', fetched_at) FROM forum_posts
  UNION SELECT 'listing_responses', '', date_trunc('hour', fetched_at)
        FROM listing_responses WHERE response_id IN (SELECT response_id FROM ({load_listings}))
  UNION SELECT 'candle_responses', symbol, date_trunc('hour', open_time) FROM ({load_candles})
), ranged AS (
  SELECT source_table, symbol, hour + INTERVAL 1 HOUR AS gap_start,
         lead(hour) OVER (PARTITION BY source_table, symbol ORDER BY hour) AS gap_end
  FROM covered WHERE hour IS NOT NULL
)
SELECT *, date_diff('hour', gap_start, gap_end) AS hours FROM ranged WHERE gap_start < gap_end
