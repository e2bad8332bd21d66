-- Latest quote per symbol over every coin element, and the number of quotes.
WITH coins AS (
  SELECT response_id, fetched_at, unnest(CAST(json_extract(json_data, '$.data') AS JSON[])) AS c
  FROM listing_responses
  WHERE json_valid(json_data) AND json_type(json_data, '$.data') = 'ARRAY'
), q AS (
  SELECT response_id, fetched_at, c->>'symbol' AS symbol,
         TRY_CAST(c->>'last_updated' AS TIMESTAMPTZ) AS last_updated,
         TRY_CAST(c->>'$.quote.USD.price' AS DOUBLE) AS price,
         trunc(TRY_CAST(c->>'cmc_rank' AS DOUBLE))::BIGINT AS cmc_rank,
         TRY_CAST(c->>'$.quote.USD.percent_change_24h' AS DOUBLE) AS percent_change_24h
  FROM coins
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY symbol
      ORDER BY last_updated DESC NULLS LAST, fetched_at DESC, response_id DESC, cmc_rank NULLS LAST) AS rn,
      count(*) OVER (PARTITION BY symbol) AS quotes
  FROM q WHERE symbol IS NOT NULL
)
SELECT symbol, last_updated, price, cmc_rank, percent_change_24h, quotes FROM ranked WHERE rn = 1
