-- Each loadable tweet and post: number of fetches, and the counts of the latest one.
WITH fetches AS (
  SELECT 'twitter' AS network, id, fetched_at, text IS NOT NULL AND source IS NOT NULL AS loadable,
         public_metrics.retweet_count AS retweets, public_metrics.reply_count AS replies,
         public_metrics.like_count AS likes, public_metrics.quote_count AS quote_count, NULL::BIGINT AS votes
  FROM tweets WHERE public_metrics IS NOT NULL
  UNION ALL
  SELECT 'forum', id, fetched_at, author IS NOT NULL AND title IS NOT NULL, NULL, NULL, NULL, NULL, score FROM forum_posts
), items AS (
  SELECT network, id, count(DISTINCT fetched_at) AS fetches, max(fetched_at) AS last_fetched_at
  FROM fetches GROUP BY ALL HAVING bool_or(loadable)
)
SELECT i.network, i.id AS post_id, i.fetches, i.last_fetched_at, max(retweets) AS retweets, max(replies) AS replies,
       max(likes) AS likes, max(quote_count) AS quote_count, max(votes) AS votes
FROM items i JOIN fetches f ON f.network = i.network AND f.id = i.id AND f.fetched_at = i.last_fetched_at
GROUP BY ALL
