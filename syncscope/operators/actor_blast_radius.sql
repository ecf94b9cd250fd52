WITH ends AS (
  SELECT DISTINCT c.id AS connection_id, e.actor_id
  FROM connections c, (SELECT 1) t,
       LATERAL (SELECT c.source_id AS actor_id UNION SELECT c.destination_id) e
  WHERE c.tombstone IS NOT TRUE AND e.actor_id IS NOT NULL
), failed AS (
  SELECT config_id, count(*) AS n FROM jobs
  WHERE lower(scope) = 'sync' AND lower(config_type) = 'sync' AND lower(status) = 'failed'
    AND COALESCE(updated_at, created_at) >= TIMESTAMPTZ '2024-02-28 18:00:00+00'
  GROUP BY config_id
)
SELECT a.id AS actor_id, a.name AS actor_name,
       (SELECT count(*) FROM ends e WHERE e.actor_id = a.id) AS live_connections,
       (SELECT COALESCE(sum(f.n), 0) FROM ends e JOIN failed f ON f.config_id = e.connection_id
         WHERE e.actor_id = a.id)::BIGINT AS failed_jobs_24h,
       (SELECT count(*) FROM ends e JOIN failed f ON f.config_id = e.connection_id WHERE e.actor_id = a.id)
         AS failing_connections
FROM actors a
