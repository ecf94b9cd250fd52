SELECT j.id, j.config_id, j.status, j.created_at, j.updated_at,
       CASE WHEN j.config_id IS NULL THEN 'null_config_id' ELSE 'no_connection' END AS reason
FROM jobs j
WHERE lower(j.scope) = 'sync' AND lower(j.config_type) = 'sync'
  AND (j.config_id IS NULL OR NOT EXISTS (SELECT 1 FROM connections c WHERE c.id = j.config_id))
