-- One row per tag of each coin element of each response.
WITH coins AS (
  SELECT response_id, unnest(CAST(json_extract(json_data, '$.data') AS JSON[])) AS c
  FROM listing_responses
  WHERE json_valid(json_data) AND json_type(json_data, '$.data') = 'ARRAY'
), tagged AS (
  SELECT response_id, c->>'symbol' AS symbol, unnest(TRY_CAST(c->'$.tags' AS VARCHAR[])) AS tags FROM coins
)
SELECT response_id, symbol, tags FROM tagged
