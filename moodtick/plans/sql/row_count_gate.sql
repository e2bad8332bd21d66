-- Staged rows per source and run hour, and whether the run may be promoted.
WITH counts AS (
  SELECT 'tweets' AS source, date_trunc('hour', fetched_at) AS run_hour, count(*) AS rows FROM tweets GROUP BY 2
  UNION ALL
  SELECT 'forum_posts', date_trunc('hour', fetched_at), count(*) FROM forum_posts GROUP BY 2
  UNION ALL
  SELECT 'listing_responses', date_trunc('hour', fetched_at),
         sum(CASE WHEN json_valid(json_data) AND json_type(json_data, '$.data') = 'ARRAY'
                  THEN json_array_length(json_data, '$.data') ELSE 0 END)
  FROM listing_responses GROUP BY 2
  UNION ALL
  SELECT 'candle_responses', date_trunc('hour', fetched_at),
         sum(CASE WHEN json_valid(payload) AND json_type(payload) = 'ARRAY' THEN json_array_length(payload) ELSE 0 END)
  FROM candle_responses GROUP BY 2
)
SELECT source, run_hour, rows::BIGINT AS rows, rows > 0 AS passed FROM counts
