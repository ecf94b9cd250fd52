WITH w AS (
  SELECT connection_id, COALESCE(list_sort(list(DISTINCT team) FILTER (WHERE team IS NOT NULL)), []) AS teams
  FROM watchlist GROUP BY connection_id
), j AS (
  SELECT config_id, count(*) FILTER (WHERE lower(status) = 'failed') AS failed_24h,
         count(*) FILTER (WHERE lower(status) = 'succeeded') AS succeeded_24h
  FROM jobs
  WHERE lower(scope) = 'sync' AND lower(config_type) = 'sync'
    AND COALESCE(updated_at, created_at) >= TIMESTAMPTZ '2024-02-28 18:00:00+00'
  GROUP BY config_id
)
SELECT w.connection_id, w.teams, c.id IS NOT NULL AS found,
       (c.id IS NOT NULL AND c.tombstone IS NOT TRUE) AS live,
       CASE WHEN c.id IS NOT NULL THEN COALESCE(lower(c.status), 'unknown') END AS status,
       COALESCE(j.failed_24h, 0) AS failed_24h, COALESCE(j.succeeded_24h, 0) AS succeeded_24h
FROM w LEFT JOIN connections c ON c.id = w.connection_id LEFT JOIN j ON j.config_id = w.connection_id
