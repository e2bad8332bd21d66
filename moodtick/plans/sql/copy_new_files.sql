-- Staged rows per run hour after the incremental copies: every landed row exactly once.
SELECT date_trunc('hour', fetched_at) AS run_hour, count(*) AS rows FROM tweets GROUP BY 1
