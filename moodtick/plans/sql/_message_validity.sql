-- Each message with the reason it is not a tweet (NULL when it is one).
SELECT kafka_partition, kafka_offset, received_at, payload,
       CASE
         WHEN regexp_replace(payload, '^[\s\x1c-\x1f\x85\xa0]+|[\s\x1c-\x1f\x85\xa0]+$', '', 'g') = '' THEN 'empty'
         WHEN NOT json_valid(payload) THEN 'malformed'
         WHEN json_type(payload) <> 'OBJECT' OR coalesce(json_type(payload, '$.data.id'), '') <> 'VARCHAR'
              OR coalesce(payload->>'$.data.id', '') = '' THEN 'no_id'
       END AS reason
FROM tweet_messages
