-- The twenty most frequent tags over every occurrence, exact counts.
WITH occ AS (
  SELECT unnest([h.tag FOR h IN entities.hashtags]) AS hashtag FROM tweets
), counts AS (
  SELECT hashtag, count(*) AS estimated_count FROM occ WHERE hashtag IS NOT NULL GROUP BY hashtag
)
SELECT row_number() OVER (ORDER BY estimated_count DESC, hashtag)::INTEGER AS rank, hashtag, estimated_count
FROM counts ORDER BY estimated_count DESC, hashtag LIMIT 20
