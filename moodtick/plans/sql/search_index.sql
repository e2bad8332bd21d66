-- Every term of each loaded tweet and post, with its counts.
WITH documents AS (
  SELECT 'twitter' AS network, id AS post_id, clean_text AS title FROM ({_loaded_tweet_rows}) JOIN ({clean_tweet_text}) USING (text)
  UNION ALL
  SELECT 'forum', id, title FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at, title, score) AS rn
    FROM forum_posts WHERE author IS NOT NULL AND title IS NOT NULL) WHERE rn = 1
), listed AS (
  SELECT network, post_id, regexp_extract_all(lower(title), '[\p{L}\p{Nd}][\p{L}\p{Nd}\p{M}]*') AS terms FROM documents
), postings AS (
  SELECT term, network, post_id, count(*) AS occurrences, any_value(n) AS document_terms
  FROM (SELECT network, post_id, len(terms) AS n, unnest(terms) AS term FROM listed) GROUP BY term, network, post_id
)
SELECT *, count(*) OVER (PARTITION BY term) AS documents FROM postings
