-- Every candle array of every candle response, positions named and typed.
WITH arrays AS (
  SELECT response_id, symbol, fetched_at, TRY_CAST(payload AS JSON) AS j
  FROM candle_responses
  WHERE json_valid(payload) AND json_type(payload) = 'ARRAY'
), candles AS (
  SELECT response_id, symbol, fetched_at,
         unnest(CAST(j AS JSON[])) AS c, generate_subscripts(CAST(j AS JSON[]), 1) AS position
  FROM arrays
)
SELECT response_id, symbol, fetched_at, position::INTEGER AS position,
       make_timestamptz(TRY_CAST(c->>0 AS BIGINT) * 1000) AS open_time,
       TRY_CAST(c->>1 AS DOUBLE) AS open, TRY_CAST(c->>2 AS DOUBLE) AS high,
       TRY_CAST(c->>3 AS DOUBLE) AS low, TRY_CAST(c->>4 AS DOUBLE) AS close,
       TRY_CAST(c->>5 AS DOUBLE) AS volume,
       make_timestamptz(TRY_CAST(c->>6 AS BIGINT) * 1000) AS close_time,
       TRY_CAST(c->>7 AS DOUBLE) AS quote_asset_volume,
       trunc(TRY_CAST(c->>8 AS DOUBLE))::BIGINT AS number_of_trades,
       TRY_CAST(c->>9 AS DOUBLE) AS taker_buy_base_asset,
       TRY_CAST(c->>10 AS DOUBLE) AS taker_buy_quote_asset,
       make_timestamptz(TRY_CAST(c->>6 AS BIGINT) * 1000) < fetched_at AS is_closed
FROM candles
