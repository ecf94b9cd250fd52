SELECT metric, labels, value, ts, cycle_id, instance FROM metric_samples WHERE metric = 'elt_sync_failed_last_1h'
