-- Coins ranked 1 to 150 within each response by rank (nulls last), symbol, name.
WITH market AS (
{load_listings}
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY response_id
                               ORDER BY cmc_rank NULLS LAST, symbol NULLS LAST, name NULLS LAST) AS position
  FROM market
)
SELECT response_id, position::INTEGER AS position, symbol, name, cmc_rank, price FROM ranked
WHERE position BETWEEN 1 AND 150
