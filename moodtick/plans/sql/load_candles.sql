-- Closed candles, one per (symbol, open_time), from the earliest-fetched response holding them closed.
WITH c AS (
{read_candles}
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY symbol, open_time ORDER BY fetched_at, response_id) AS rn
  FROM c WHERE is_closed
)
SELECT symbol, open_time, open, high, low, close, close_time, volume AS volume_1h, quote_asset_volume,
       number_of_trades
FROM ranked WHERE rn = 1
