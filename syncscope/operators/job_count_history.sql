WITH ticks AS (
  SELECT TIMESTAMPTZ '2024-02-28 18:00:00+00' + INTERVAL 1 HOUR * k AS tick FROM range(0, 25) t(k)
), j AS (
  SELECT lower(status) AS s, COALESCE(updated_at, created_at) AS et FROM jobs
)
SELECT t.tick,
  (SELECT count(*) FROM j WHERE s = 'failed' AND et >= t.tick - INTERVAL 1 HOUR AND et < t.tick) AS failed_last_1h,
  (SELECT count(*) FROM j WHERE s = 'failed' AND et >= t.tick - INTERVAL 24 HOUR AND et < t.tick) AS failed_last_24h,
  (SELECT count(*) FROM j WHERE s = 'succeeded' AND et >= t.tick - INTERVAL 24 HOUR AND et < t.tick) AS succeeded_last_24h,
  (SELECT count(*) FROM j WHERE s = 'cancelled' AND et >= t.tick - INTERVAL 24 HOUR AND et < t.tick) AS cancelled_last_24h
FROM ticks t
