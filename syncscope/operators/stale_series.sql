WITH ks AS (SELECT DISTINCT instance, cycle_id, metric, labels, value, ts FROM metric_samples),
ser AS (
  SELECT *, CASE WHEN len(json_keys(labels)) = 0 THEN metric
            ELSE metric || '{' || array_to_string(list_transform(list_sort(json_keys(labels)),
                 lambda k: k || '="' || replace(replace(replace(json_extract_string(labels, '$."' || k || '"'),
                      '\', '\\'), '"', '\"'), chr(10), '\n') || '"'), ',') || '}' END AS series
  FROM ks
),
ord AS (
  SELECT instance, cycle_id, ts,
         lag(cycle_id) OVER (PARTITION BY instance ORDER BY ts, cycle_id) AS prev
  FROM (SELECT instance, cycle_id, max(ts) AS ts FROM metric_samples GROUP BY ALL)
)
SELECT o.instance, o.cycle_id, p.series, o.prev AS previous_cycle_id, p.value AS last_value
FROM ord o JOIN ser p ON p.instance = o.instance AND p.cycle_id = o.prev
WHERE NOT EXISTS (SELECT 1 FROM ser c WHERE c.instance = o.instance AND c.cycle_id = o.cycle_id
                  AND c.series = p.series)
