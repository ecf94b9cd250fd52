WITH r AS (
  SELECT config_id, lower(status) AS s FROM jobs
  WHERE lower(scope) = 'sync' AND lower(config_type) = 'sync'
    AND COALESCE(updated_at, created_at) >= TIMESTAMPTZ '2024-02-28 18:00:00+00'
), a AS (
  SELECT config_id AS connection_id, count(*) AS jobs,
         count(*) FILTER (WHERE s = 'failed') AS failed,
         count(*) FILTER (WHERE s = 'succeeded') AS succeeded,
         count(*) FILTER (WHERE s = 'cancelled') AS cancelled
  FROM r GROUP BY config_id
)
SELECT *, CASE WHEN failed + succeeded + cancelled > 0
               THEN failed::DOUBLE / (failed + succeeded + cancelled) END AS failure_rate
FROM a
