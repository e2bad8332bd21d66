-- Duplicate counts of declared keys and orphan counts of declared foreign keys.
SELECT 'tweets_id' AS check_name,
       (SELECT count(*) FROM (SELECT id FROM tweets GROUP BY id HAVING count(*) > 1)) AS duplicates,
       NULL::BIGINT AS orphans
UNION ALL
SELECT 'posts_id', (SELECT count(*) FROM (SELECT id FROM forum_posts GROUP BY id HAVING count(*) > 1)), NULL
UNION ALL
SELECT 'market_symbol_time',
       (SELECT count(*) FROM (SELECT symbol, last_updated FROM ({load_listings}) GROUP BY 1, 2 HAVING count(*) > 1)),
       NULL
UNION ALL
SELECT 'hashtags_tweet', NULL,
       (SELECT count(*) FROM ({tweet_hashtags}) h
        WHERE NOT EXISTS (SELECT 1 FROM ({_loaded_tweet_rows}) t WHERE t.id = h.tweet_id))
UNION ALL
SELECT 'tags_symbol', NULL,
       (SELECT count(*) FROM (SELECT DISTINCT symbol FROM ({listing_tags})) g
        WHERE NOT EXISTS (SELECT 1 FROM ({load_listings}) m WHERE m.symbol = g.symbol))
