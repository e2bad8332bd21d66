-- Each used hashtag mapped to the best-ranked coin whose symbol or name it spells, ignoring case.
WITH tags AS (SELECT DISTINCT hashtag FROM ({tweet_hashtags_all})),
coins AS (SELECT symbol, name, min(cmc_rank) AS rank FROM ({load_listings}) WHERE symbol IS NOT NULL GROUP BY 1, 2),
aliases AS (
  SELECT lower(symbol) AS alias, symbol, rank FROM coins
  UNION SELECT lower(name), symbol, rank FROM coins WHERE name IS NOT NULL
), matched AS (
  SELECT t.hashtag, a.symbol, a.rank FROM tags t
  JOIN aliases a ON lower(regexp_replace(t.hashtag, '^[\s\x1c-\x1f\x85\xa0]+|[\s\x1c-\x1f\x85\xa0]+$', '', 'g')) = a.alias
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY hashtag ORDER BY rank NULLS LAST, symbol) AS rn FROM matched
)
SELECT hashtag, symbol, rank FROM ranked WHERE rn = 1
