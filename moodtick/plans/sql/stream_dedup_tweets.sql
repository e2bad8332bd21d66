-- Each tweet id once, from its first delivery, with the number of valid deliveries.
WITH valid AS (
  SELECT payload->>'$.data.id' AS tweet_id,
         TRY_CAST(payload->>'$.data.created_at' AS TIMESTAMPTZ) AS created_at,
         received_at, kafka_partition, kafka_offset
  FROM ({_message_validity}) WHERE reason IS NULL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY tweet_id ORDER BY received_at, kafka_partition, kafka_offset) AS rn,
         count(*) OVER (PARTITION BY tweet_id) AS deliveries
  FROM valid
)
SELECT tweet_id, created_at, received_at, kafka_partition, kafka_offset, deliveries FROM ranked WHERE rn = 1
