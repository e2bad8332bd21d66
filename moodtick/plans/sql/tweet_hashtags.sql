-- First tag of each tweet's first-landed row.
WITH f AS (
{_first_landed_tags}
)
SELECT id AS tweet_id, entities.hashtags[1].tag AS hashtag FROM f WHERE entities.hashtags[1].tag IS NOT NULL
