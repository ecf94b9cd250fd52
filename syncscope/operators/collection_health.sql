SELECT instance, cycle_id, ts, CASE WHEN ok THEN 1.0 ELSE 0.0 END AS exporter_up,
       COALESCE(epoch_us(max(CASE WHEN ok THEN ts END) OVER (PARTITION BY instance ORDER BY ts, cycle_id
                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) / 1e6, 0.0) AS last_success_timestamp_seconds,
       duration_seconds AS last_collection_duration_seconds
FROM cycles
