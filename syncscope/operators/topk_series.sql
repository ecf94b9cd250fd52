WITH ks AS (SELECT DISTINCT instance, cycle_id, metric, labels, value, ts FROM metric_samples),
ser AS (
  SELECT *, CASE WHEN len(json_keys(labels)) = 0 THEN metric
            ELSE metric || '{' || array_to_string(list_transform(list_sort(json_keys(labels)),
                 lambda k: k || '="' || replace(replace(replace(json_extract_string(labels, '$."' || k || '"'),
                      '\', '\\'), '"', '\"'), chr(10), '\n') || '"'), ',') || '}' END AS series
  FROM ks
),
r AS (
  SELECT instance, cycle_id, series, value,
         row_number() OVER (PARTITION BY instance, cycle_id ORDER BY isnan(value), value DESC, series) AS rank
  FROM ser WHERE metric = 'elt_sync_last_duration_seconds'
)
SELECT instance, cycle_id, rank, series, value FROM r WHERE rank <= 10
