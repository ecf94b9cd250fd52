WITH a AS (SELECT DISTINCT id, job_id, created_at, updated_at FROM attempts),
r AS (
  SELECT a.id AS attempt_id, a.job_id, COALESCE(a.created_at, j.created_at) AS started_at,
         COALESCE(a.updated_at, j.updated_at) AS finished_at
  FROM a LEFT JOIN jobs j ON j.id = a.job_id
)
SELECT *, COALESCE(GREATEST(epoch_us(finished_at) - epoch_us(started_at), 0) / 1e6, 0.0) AS duration_seconds FROM r
