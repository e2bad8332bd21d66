-- Each distinct tweet text with mentions, links and non-alphanumeric characters blanked, spaces collapsed.
SELECT text,
       trim(regexp_replace(
         regexp_replace(text,
           '(@[A-Za-z0-9]+)|([^0-9A-Za-z \t])|([\pL\pN_]+://[^\s\x1c-\x1f\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+)',
           ' ', 'g'),
         '[ \t]+', ' ', 'g')) AS clean_text
FROM (SELECT DISTINCT text FROM tweets WHERE text IS NOT NULL)
