-- Emoji, description and code-point count per distinct key, the greatest line number winning.
WITH f AS (
  SELECT line_no, string_split(trim(line, E' \t\n\r\x0B\x0C'), E'\t') AS parts FROM lexicon_emoji
), t AS (
  SELECT parts[1] AS emoji, parts[2] AS description, line_no FROM f
  WHERE parts[1] <> '' AND parts[2] IS NOT NULL
)
SELECT emoji, arg_max(description, line_no) AS description, length(emoji)::INTEGER AS code_points,
       max(line_no) AS line_no
FROM t GROUP BY emoji
