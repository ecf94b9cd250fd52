WITH ks AS (SELECT DISTINCT instance, cycle_id, metric, labels, value, ts FROM metric_samples),
ser AS (
  SELECT *, CASE WHEN len(json_keys(labels)) = 0 THEN metric
            ELSE metric || '{' || array_to_string(list_transform(list_sort(json_keys(labels)),
                 lambda k: k || '="' || replace(replace(replace(json_extract_string(labels, '$."' || k || '"'),
                      '\', '\\'), '"', '\"'), chr(10), '\n') || '"'), ',') || '}' END AS series
  FROM ks
),
src AS (
  SELECT instance, cycle_id,
         last(CASE WHEN ok THEN cycle_id END IGNORE NULLS) OVER (PARTITION BY instance ORDER BY ts, cycle_id
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS source_cycle_id
  FROM cycles
)
SELECT src.instance, src.cycle_id, ser.series, src.source_cycle_id, ser.value
FROM src JOIN ser ON ser.cycle_id = src.source_cycle_id
