-- Every message forwarded unchanged with no key.
SELECT kafka_partition AS source_partition, kafka_offset AS source_offset, NULL::VARCHAR AS key,
       payload AS value
FROM tweet_messages
