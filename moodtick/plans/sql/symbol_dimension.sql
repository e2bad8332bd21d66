-- One row per symbol from its latest snapshot row, supplies truncated to whole numbers.
WITH market AS (
{load_listings}
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY symbol
      ORDER BY last_updated DESC NULLS LAST, response_id DESC, cmc_rank NULLS LAST, name NULLS LAST) AS rn
  FROM market
)
SELECT symbol AS symbol_code, name, cmc_rank,
       trunc(circulating_supply)::BIGINT AS circulating_supply, trunc(total_supply)::BIGINT AS total_supply,
       trunc(max_supply)::BIGINT AS max_supply, num_market_pairs,
       NULL::BIGINT AS market_cap_by_total_supply_strict,
       trunc(market_cap_dominance)::BIGINT AS market_cap_dominance,
       trunc(fully_diluted_market_cap)::BIGINT AS fully_diluted_market_cap, last_updated
FROM ranked WHERE rn = 1
