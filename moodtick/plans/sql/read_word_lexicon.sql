-- Token and valence per distinct lexicon token, the greatest line number winning.
WITH f AS (
  SELECT line_no, string_split(trim(line, E' \t\n\r\x0B\x0C'), E'\t') AS parts FROM lexicon_words
), t AS (
  SELECT parts[1] AS token, TRY_CAST(parts[2] AS DOUBLE) AS valence, line_no FROM f
  WHERE parts[1] <> '' AND TRY_CAST(parts[2] AS DOUBLE) IS NOT NULL
)
SELECT token, arg_max(valence, line_no) AS valence, max(line_no) AS line_no FROM t GROUP BY token
