-- The ten newest loaded candles of BTCUSDT from 1h responses.
WITH c AS (
  SELECT r.* FROM ({read_candles}) r
  JOIN candle_responses cr ON cr.response_id = r.response_id
  WHERE cr.interval = '1h'
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY symbol, open_time ORDER BY fetched_at, response_id) AS rn
  FROM c WHERE is_closed
)
SELECT symbol, open_time, open, high, low, close, close_time, volume AS volume_1h, quote_asset_volume,
       number_of_trades
FROM ranked WHERE rn = 1 AND symbol = 'BTCUSDT' ORDER BY open_time DESC LIMIT 10
