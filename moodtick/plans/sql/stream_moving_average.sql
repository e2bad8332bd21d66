-- Mean price per symbol over one-hour windows starting every quarter hour.
WITH coins AS (
  SELECT unnest(CAST(json_extract(json_data, '$.data') AS JSON[])) AS c
  FROM listing_responses
  WHERE json_valid(json_data) AND json_type(json_data, '$.data') = 'ARRAY'
), q AS (
  SELECT c->>'symbol' AS symbol, TRY_CAST(c->>'last_updated' AS TIMESTAMPTZ) AS ts,
         TRY_CAST(c->>'$.quote.USD.price' AS DOUBLE) AS price
  FROM coins
), w AS (
  SELECT symbol, price, time_bucket(INTERVAL 15 MINUTE, ts) - INTERVAL 15 MINUTE * k AS window_start
  FROM q, range(0, 4) AS r(k)
  WHERE price IS NOT NULL AND ts IS NOT NULL
)
SELECT symbol, window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS quotes,
       avg(price) AS average_price
FROM w GROUP BY symbol, window_start
