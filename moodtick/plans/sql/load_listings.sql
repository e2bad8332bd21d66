-- Final market rows: one per coin element of every response whose data is an array.
WITH coins AS (
  SELECT response_id, unnest(CAST(json_extract(json_data, '$.data') AS JSON[])) AS c
  FROM listing_responses
  WHERE json_valid(json_data) AND json_type(json_data, '$.data') = 'ARRAY'
)
SELECT response_id,
       c->>'symbol' AS symbol,
       c->>'name' AS name,
       trunc(TRY_CAST(c->>'cmc_rank' AS DOUBLE))::BIGINT AS cmc_rank,
       TRY_CAST(c->>'circulating_supply' AS DOUBLE) AS circulating_supply,
       TRY_CAST(c->>'total_supply' AS DOUBLE) AS total_supply,
       TRY_CAST(c->>'max_supply' AS DOUBLE) AS max_supply,
       trunc(TRY_CAST(c->>'num_market_pairs' AS DOUBLE))::BIGINT AS num_market_pairs,
       TRY_CAST(c->>'$.quote.USD.market_cap' AS DOUBLE) AS market_cap,
       TRY_CAST(c->>'$.quote.USD.market_cap_dominance' AS DOUBLE) AS market_cap_dominance,
       TRY_CAST(c->>'$.quote.USD.fully_diluted_market_cap' AS DOUBLE) AS fully_diluted_market_cap,
       TRY_CAST(c->>'$.quote.USD.price' AS DOUBLE) AS price,
       TRY_CAST(c->>'$.quote.USD.volume_24h' AS DOUBLE) AS volume_24h,
       TRY_CAST(c->>'$.quote.USD.volume_7d' AS DOUBLE) AS volume_7d,
       TRY_CAST(c->>'$.quote.USD.volume_30d' AS DOUBLE) AS volume_30d,
       TRY_CAST(c->>'$.quote.USD.percent_change_1h' AS DOUBLE) AS percent_change_1h,
       TRY_CAST(c->>'$.quote.USD.percent_change_24h' AS DOUBLE) AS percent_change_24h,
       TRY_CAST(c->>'$.quote.USD.percent_change_7d' AS DOUBLE) AS percent_change_7d,
       TRY_CAST(c->>'last_updated' AS TIMESTAMPTZ) AS last_updated
FROM coins
