WITH s AS (
  SELECT *, row_number() OVER (PARTITION BY instance ORDER BY ts, cycle_id) AS seq FROM cycles
), f AS (
  SELECT *, seq - row_number() OVER (PARTITION BY instance ORDER BY seq) AS grp FROM s WHERE NOT ok
), g AS (
  SELECT instance, grp, min(seq) AS first_seq, max(seq) AS last_seq, count(*) AS failed_cycles,
         COALESCE(list_sort(list(DISTINCT error_class) FILTER (WHERE error_class IS NOT NULL)), []) AS error_classes,
         sum(duration_seconds) AS total_duration_seconds
  FROM f GROUP BY instance, grp
)
SELECT g.instance, a.ts AS first_failed_at, b.ts AS last_failed_at, g.failed_cycles, n.ts AS recovered_at,
       g.error_classes, g.total_duration_seconds
FROM g
JOIN s a ON a.instance = g.instance AND a.seq = g.first_seq
JOIN s b ON b.instance = g.instance AND b.seq = g.last_seq
LEFT JOIN s n ON n.instance = g.instance AND n.seq = g.last_seq + 1
