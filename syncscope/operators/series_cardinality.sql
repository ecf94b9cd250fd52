WITH ks AS (SELECT DISTINCT instance, cycle_id, metric, labels, value, ts FROM metric_samples),
ser AS (
  SELECT *, CASE WHEN len(json_keys(labels)) = 0 THEN metric
            ELSE metric || '{' || array_to_string(list_transform(list_sort(json_keys(labels)),
                 lambda k: k || '="' || replace(replace(replace(json_extract_string(labels, '$."' || k || '"'),
                      '\', '\\'), '"', '\"'), chr(10), '\n') || '"'), ',') || '}' END AS series
  FROM ks
)
SELECT instance, cycle_id, metric, count(DISTINCT series) AS series, count(*) AS row_count
FROM ser GROUP BY ALL
