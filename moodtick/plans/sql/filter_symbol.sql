-- Market rows of symbol BTC, matched exactly.
WITH market AS (
{load_listings}
)
SELECT response_id, symbol, name, price, volume_24h, market_cap, cmc_rank, last_updated
FROM market WHERE symbol = 'BTC'
