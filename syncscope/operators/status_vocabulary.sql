WITH raw AS (
  SELECT 'connections' AS table_name, status AS raw_status FROM connections
  UNION ALL SELECT 'jobs', status FROM jobs
)
SELECT table_name, raw_status, count(*) AS row_count, COALESCE(lower(raw_status), 'unknown') AS normalized,
       CASE WHEN table_name = 'connections'
            THEN COALESCE(lower(raw_status), 'unknown') IN ('active', 'inactive', 'deprecated')
            ELSE COALESCE(lower(raw_status), 'unknown') IN ('pending', 'running', 'incomplete', 'failed', 'succeeded', 'cancelled')
       END AS recognised
FROM raw GROUP BY table_name, raw_status
