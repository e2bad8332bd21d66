-- Every distinct tag of each tweet's first-landed row with the position of its first occurrence.
WITH f AS (
{_first_landed_tags}
), tags AS (
  SELECT id, unnest([h.tag FOR h IN entities.hashtags]) AS tag,
         generate_subscripts([h.tag FOR h IN entities.hashtags], 1) AS pos
  FROM f
)
SELECT id AS tweet_id, tag AS hashtag, min(pos)::INTEGER AS position FROM tags WHERE tag IS NOT NULL GROUP BY id, tag
