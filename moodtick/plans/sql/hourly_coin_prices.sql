-- Quote count, mean, low, high and last price per symbol and hour of last_updated.
WITH market AS (
{load_listings}
)
SELECT symbol, date_trunc('hour', last_updated) AS hour_start, count(*) AS quotes,
       avg(price) AS average_price, min(price) AS low_price, max(price) AS high_price,
       arg_max(price, (last_updated, response_id, -coalesce(cmc_rank, 4611686018427387904))) AS last_price
FROM market WHERE last_updated IS NOT NULL
GROUP BY symbol, date_trunc('hour', last_updated)
