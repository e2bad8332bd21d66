-- Landed rows that break a not-null rule of their load, with every rule they break.
SELECT 'tweets' AS source_table, date_trunc('hour', fetched_at) AS run_hour, id, fetched_at,
       concat_ws(',', CASE WHEN text IS NULL THEN 'not_null:text' END, CASE WHEN source IS NULL THEN 'not_null:source' END,
                 CASE WHEN public_metrics IS NULL THEN 'not_null:public_metrics' END) AS broken_rules
FROM tweets WHERE text IS NULL OR source IS NULL OR public_metrics IS NULL
UNION ALL
SELECT 'forum_posts', date_trunc('hour', fetched_at), id, fetched_at,
       concat_ws(',', CASE WHEN author IS NULL THEN 'not_null:author' END, CASE WHEN title IS NULL THEN 'not_null:title' END)
FROM forum_posts WHERE author IS NULL OR title IS NULL
