-- Row counts of the final tables after loading every run once.
SELECT 'final_tweets' AS table_name,
       (SELECT count(DISTINCT id) FROM tweets
        WHERE text IS NOT NULL AND source IS NOT NULL AND public_metrics IS NOT NULL) AS row_count
UNION ALL SELECT 'final_hashtags', (SELECT count(DISTINCT id) FROM tweets WHERE entities.hashtags[1].tag IS NOT NULL)
UNION ALL SELECT 'final_posts', (SELECT count(DISTINCT id) FROM forum_posts WHERE author IS NOT NULL AND title IS NOT NULL)
UNION ALL SELECT 'final_market', (SELECT count(*) FROM ({load_listings}))
UNION ALL SELECT 'final_coin_tags', (SELECT count(*) FROM ({listing_tags}))
UNION ALL SELECT 'candle_facts', (SELECT count(*) FROM ({load_candles}))
