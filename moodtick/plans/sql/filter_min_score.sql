-- Post rows whose score at fetch time is above 2.
SELECT id, score, fetched_at FROM forum_posts WHERE score > 2
